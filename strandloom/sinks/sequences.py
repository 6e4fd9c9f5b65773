"""Writers for FASTQ, FASTA, GFF and SAM files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from strandloom.schemas import SAM_FIELDS
from strandloom.sinks.outputs import Outputs
from strandloom.sinks.tables import (
    PER_SAMPLE,
    repartition_for_write,
    write_prepartitioned_lines,
    write_lines,
)


def fastq_record_sql(read_id: str, seq: str, qual: str) -> str:
    """Return a SQL expression that formats a read as a four-line FASTQ record."""
    return rf"concat('@', {read_id}, '\n', coalesce({seq}, ''), '\n+\n', coalesce({qual}, ''))"


def fasta_record_sql(header_line: str, seq: str, width: int | None = 60) -> str:
    """Return a SQL expression that formats a FASTA record, wrapping the sequence at ``width`` if set."""
    if width:
        seq = rf"regexp_replace({seq}, '(?s).{{{width}}}(?=.)', '$0\n')"
    return rf"concat({header_line}, '\n', {seq})"


def write_fastq(pairs: DataFrame, path: str, by: Sequence[str] = PER_SAMPLE) -> None:
    """Write read pairs as gzipped FASTQ, partitioned by sample and mate.

    Both mates of a pair are written by the same task, so files with the same name under ``mate=1`` and
    ``mate=2`` contain the same reads in the same order.
    """
    unpivot_expr = "stack(2, 1, seq1, qual1, 2, seq2, qual2) AS (mate, seq, qual)"
    reads = (
        repartition_for_write(pairs, by)
        .selectExpr(*by, "read_id", unpivot_expr)
        .sortWithinPartitions(*by, "mate", "read_id")
    )
    record_expr = fastq_record_sql("read_id", "seq", "qual")
    write_prepartitioned_lines(reads, path, record_expr, [*by, "mate"], gzip=True)


def write_fasta(
    rows: DataFrame,
    path: str,
    header_line: str = "header_line",
    seq: str = "seq",
    *,
    by: Sequence[str] = PER_SAMPLE,
    width: int | None = 60,
    gzip: bool = True,
) -> None:
    """Write sequences as FASTA per sample. ``header_line`` must include the leading ``>``."""
    write_lines(rows, path, fasta_record_sql(header_line, seq, width), by=by, gzip=gzip)


def write_gene_fasta(genes: DataFrame, path: str, seq: str) -> None:
    """Write the ``protein`` or ``dna`` column as FASTA, with gene coordinates in the headers."""
    header_expr = "concat('>', concat_ws(' # ', gene_id, start_pos, end_pos, if(strand = '+', 1, -1)))"
    write_fasta(genes, path, header_expr, seq, width=None)


def write_gff(genes: DataFrame, path: str) -> None:
    """Write genes as gzipped GFF3 annotations per sample, sorted by contig and position."""
    line_expr = (
        r"concat_ws('\t', contig_id, 'strandloom', 'CDS', start_pos, end_pos, '.', strand, '0', "
        "concat('ID=', gene_id))"
    )
    sort_cols = ["contig_id", "start_pos", "end_pos"]
    write_lines(
        genes, path, line_expr, order=sort_cols, first_line="##gff-version 3", gzip=True
    )


def build_gene_outputs(genes: DataFrame) -> Outputs:
    return {
        "proteins": partial(write_gene_fasta, genes, seq="protein"),
        "gene_sequences": partial(write_gene_fasta, genes, seq="dna"),
        "gene_annotations": partial(write_gff, genes),
    }


def write_sam(
    alignments: DataFrame,
    path: str,
    by: Sequence[str] = ("sample_name", "db_name"),
    coordinate_order: Sequence[str] = (),
    references: DataFrame | None = None,
    gzip: bool = False,
) -> None:
    """Write alignments as SAM. Optional fields come from the ``tags`` column, falling back to ``nm``.

    ``references`` supplies the ``by`` columns, ``rname`` and ``ref_length`` for the ``@SQ`` lines. This
    header can be as large as the records, so it is written once per partition directory. Concatenate
    the directory's part files in filename order to get a complete SAM file.
    """
    tags_expr = "tags" if "tags" in alignments.columns else "concat('NM:i:', nm)"
    line_expr = rf"concat_ws('\t', {', '.join(SAM_FIELDS)}, {tags_expr})"
    header = f"@HD\tVN:1.6\tSO:{'coordinate' if coordinate_order else 'unsorted'}"
    if references is None:
        write_lines(
            alignments,
            path,
            line_expr,
            by=by,
            order=coordinate_order,
            first_line=header,
            gzip=gzip,
        )
        return
    partition_keys = references.select(*by).union(alignments.select(*by)).distinct()
    sections = (
        partition_keys.selectExpr("*", "0 AS section", f"'{header}' AS line"),
        references.selectExpr(
            "*",
            "1 AS section",
            r"concat('@SQ\tSN:', rname, '\tLN:', ref_length) AS line",
        ),
        alignments.selectExpr("*", "2 AS section", f"{line_expr} AS line"),
    )
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
    sort_exprs = [
        "section",
        "if(section = 1, rname, NULL)",
        *(coordinate_order or ["qname"]),
    ]
    write_lines(lines, path, "line", by=by, order=sort_exprs, gzip=gzip)
