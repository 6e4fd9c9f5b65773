"""Writers for bin, MAG and mobile element output files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from strandloom.operators.bins import select_mags
from strandloom.sinks.named_files import safe_name, write_named_files
from strandloom.sinks.outputs import Outputs
from strandloom.sinks.sequences import fasta_record_sql
from strandloom.sinks.tables import PER_SAMPLE, write_table

# Column headers for the bin and MAG summaries, excluding the leading id column.
_SUMMARY_HEADERS = {
    "completeness": "completeness",
    "contamination": "contamination",
    "bin_score": "bin_score",
    "contigs": "contigs",
    "genome_size": "genome_size",
    "contig_n50": "contig_N50",
    "gc_content": "GC_content",
    "classification": "classification",
    "closest_genome_reference": "closest_genome_reference",
}


def write_contig_to_bin(
    members: DataFrame, path: str, by: Sequence[str] = PER_SAMPLE
) -> None:
    write_table(members, path, ["contig_id", "bin_id"], by=by, sep="\t", header=False)


def build_consensus_outputs(members: DataFrame, scores: DataFrame) -> Outputs:
    return {
        "consensus_bins": partial(write_contig_to_bin, members),
        "consensus_summary": partial(write_table, scores, sep="\t", one_file=True),
    }


def build_bin_summary_outputs(
    bins: DataFrame, samples: DataFrame | None = None
) -> Outputs:
    write = partial(write_table, one_file=True, samples=samples)
    return {
        "bin_summary": partial(
            write, bins, columns={"bin_id": "bin"} | _SUMMARY_HEADERS
        ),
        "mag_summary": partial(
            write, select_mags(bins), columns={"bin_id": "MAG"} | _SUMMARY_HEADERS
        ),
    }


def write_bin_taxonomy(
    taxonomy: DataFrame, path: str, samples: DataFrame | None = None
) -> None:
    write_table(
        taxonomy.withColumnRenamed("bin_id", "bin"),
        path,
        one_file=True,
        samples=samples,
    )


def write_bin_fasta(sequences: DataFrame, path: str) -> None:
    """Write each bin as ``<sample>/mags/<bin>.fa.gz`` or ``<sample>/bins/<bin>.fa.gz``.

    Tasks stream each bin's contigs to its file, so memory use does not grow with bin size.
    """
    sample = safe_name("sample_name")
    bin_id = safe_name("bin_id")
    file_name_sql = (
        f"concat({sample}, if(is_mag, '/mags/', '/bins/'), {bin_id}, '.fa.gz')"
    )
    record_sql = fasta_record_sql("concat('>', contig_id)", "seq")
    write_named_files(
        sequences, path, file_name_sql, record_sql, order=["contig_id"], gzip=True
    )


def build_mobile_element_outputs(
    elements: DataFrame, samples: DataFrame | None = None
) -> Outputs:
    return {
        f"{element_type}_summary": partial(
            write_table,
            elements.filter(f"element_type = '{element_type}'"),
            sep="\t",
            samples=samples,
        )
        for element_type in ("plasmid", "virus")
    }
