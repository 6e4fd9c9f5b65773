"""Test the text format readers and writers. All file contents, including malformed ones, are synthetic."""

import csv
import gzip
import io
import json
import random
import textwrap
from contextlib import contextmanager

import pytest

from strandloom.operators import taxonomy
from strandloom.plans.catalog import JOBS
from strandloom.plans.definitions import SqlDefinitions
from strandloom.runtime.scratch import materialize
from strandloom.sinks.bin_files import write_bin_fasta, write_bin_taxonomy
from strandloom.sinks.resistance_files import write_gene_mapping
from strandloom.sinks.sequences import write_sam
from strandloom.sinks.tables import write_table
from strandloom.sources import logs, result_files, sequences
from strandloom.sources.text import scan_whole_files
from strandloom.workflows import file_jobs
from tests.support.compare import (
    assert_same_rows,
    read_csv_rows,
    list_data_files,
    read_folder_lines,
)
from tests.support.text_files import write_text

DEFINITIONS = SqlDefinitions()


@contextmanager
def session_setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def tiny_splits(spark):
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", "97")


def test_large_taxonomy_table_has_single_header(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "'s' AS sample_name", "md5(string(id)) AS bin_id"
    )
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000"
    ):
        write_bin_taxonomy(df, str(tmp_path / "out"))
    lines = read_folder_lines(tmp_path / "out")
    assert len(lines) == 20_001 and lines.count("bin") == 1


def test_fasta_scan_is_independent_of_line_width_line_endings_and_splits(
    spark, tmp_path
):
    records = [(f"c{n}", "ACgtN" * 3 * n) for n in range(9)]
    for sample, filename, width, newline in (
        ("a", "x.fa", 7, "\n"),
        ("b", "x.fa.gz", 60, "\r\n"),
    ):
        lines = (
            line
            for seq_id, seq in records
            for line in (f">{seq_id} x>y", *textwrap.wrap(seq, width))
        )
        write_text(
            tmp_path / sample / filename, newline + newline.join(lines) + newline
        )
    write_text(tmp_path / "c" / "empty.fa", "")
    with tiny_splits(spark):
        actual = (
            sequences.scan_fasta(spark, str(tmp_path))
            .select("sample_name", "seq_id", "seq")
            .collect()
        )
    assert_same_rows(
        actual, [(sample, *record) for sample in "ab" for record in records]
    )


def test_sam_output_is_sorted_and_preserves_all_fields(spark, study, tmp_path):
    write_sam(study.alignments, str(tmp_path / "in"))
    tagged_record = (
        "z\t0\tk30_1\t1\t9\t4M\t*\t0\t0\tACGT\tFFFF\tAS:i:4\tNM:i:1\tXX:Z:a b"
    )
    write_text(
        tmp_path / "in" / "s1" / "assembly" / "more.sam",
        f"@SQ\tSN:k30_1\tLN:9\n{tagged_record}\n",
    )
    file_jobs.sort_sam_files(spark, str(tmp_path / "in"), str(tmp_path))
    output_df = sequences.scan_alignments(spark, str(tmp_path / "sorted_alignments"))
    assert_same_rows(
        output_df.filter("qname != 'z'").drop("tags"), study.alignments.collect()
    )
    lines = read_folder_lines(
        tmp_path / "sorted_alignments" / "sample_name=s1" / "db_name=assembly"
    )
    coordinates = [
        (fields[2], int(fields[3]))
        for line in lines
        if len(fields := line.split("\t")) > 10
    ]
    assert lines[:2] == ["@HD\tVN:1.6\tSO:coordinate", "@SQ\tSN:k30_1\tLN:9"]
    assert tagged_record in lines and coordinates == sorted(coordinates)


def test_clean_reads_writes_mates_in_matching_order_with_qc_report(
    spark, study, tmp_path
):
    pairs = (
        JOBS["clean_reads"](spark, study.folder, str(tmp_path))
        .filter("sample_name = 's1'")
        .collect()
    )
    mate1_lines, mate2_lines = (
        read_folder_lines(tmp_path / "cleaned_reads" / "sample_name=s1" / f"mate={m}")
        for m in (1, 2)
    )
    assert mate1_lines[::4] == mate2_lines[::4]
    actual = zip(
        mate1_lines[::4],
        mate1_lines[1::4],
        mate1_lines[3::4],
        mate2_lines[1::4],
        mate2_lines[3::4],
    )
    assert_same_rows([("s1", header[1:], *rest) for header, *rest in actual], pairs)
    reports_df = logs.scan_qc_reports(
        scan_whole_files(spark, {"qc_json": str(tmp_path / "qc_reports")}, "log_kind")
    )
    assert reports_df.filter("sample_name = 's1'").first().reads_after_qc == 2 * len(
        pairs
    )
    assert json.loads((tmp_path / "qc_reports" / "s1" / "qc.json").read_text())[
        "summary"
    ]["before_filtering"]


def test_qc_summary_writes_formatted_display_table(spark, study, tmp_path):
    JOBS["qc_summary"](spark, study.folder, str(tmp_path))
    header, rows = read_csv_rows(tmp_path / "quality_summary_display")
    assert header[:4] == [
        "sample",
        "#reads",
        "#reads_afterQC",
        "%reads_filtered_by_quality",
    ]
    assert rows == sorted(rows) and rows[2][:7] == [
        "s1",
        "1,000",
        "900",
        "10.00%",
        "1,260,000",
        "93.13%",
        "",
    ]


def test_wide_matrices_preserve_special_characters_in_names(spark, study, tmp_path):
    for job_name in ("resistance_gene_matrix", "drug_class_counts"):
        JOBS[job_name](spark, study.folder, str(tmp_path))
    fixed_columns = [
        "sampleID",
        "contig",
        "contig_len",
        "level",
        "classification",
        "#ARGs",
    ]
    header, rows = read_csv_rows(tmp_path / "gene_matrix_all_possible")
    assert header == [*fixed_columns, "GENEA", 'gene(6\')-B.1, "x"', "geneA", "geneD"]
    assert [
        "s1",
        "k30_1",
        "1630",
        "species",
        "Alphella prima",
        "3",
        "1",
        "0",
        "2",
        "0",
    ] in rows
    assert ["s1", "k30_2", "", "genus", "Alphella", "2", "1", "0", "1", "0"] in rows
    assert any(row[4] == 'Bétella "secunda", sp.' for row in rows)
    header, rows = read_csv_rows(tmp_path / "gene_matrix_all_present")
    assert "geneD" not in header and all(len(row) == len(header) for row in rows)
    header, rows = read_csv_rows(tmp_path / "drug_class_counts" / "sample_name=s1")
    assert header[2:] == [
        "Penam",
        "aminoglycoside",
        "cephalosporin",
        "glycopeptide",
        "penam",
        "β-lactam",
    ]
    assert ["k30_4", "1", *"000000"] in rows and ["k30_1", "3", *"001020"] in rows


def test_writes_one_named_fasta_file_per_bin(spark, tmp_path):
    rows = [("s", "good", True, "c0", "a" * 70)] + [
        ("s", "huge", False, f"c{n}", "C" * 90) for n in range(10)
    ]
    members_df = spark.createDataFrame(
        rows, ["sample_name", "bin_id", "is_mag", "contig_id", "seq"]
    )
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50"
    ):
        write_bin_fasta(members_df, str(tmp_path / "out"))
    text = gzip.decompress(
        (tmp_path / "out" / "s" / "mags" / "good.fa.gz").read_bytes()
    ).decode()
    assert text == f">c0\n{'a' * 60}\n{'a' * 10}\n"
    assert [file.name for file in list_data_files(tmp_path / "out" / "s" / "bins")] == [
        "huge.fa.gz"
    ]
    assert (
        sequences.scan_bin_fasta(spark, str(tmp_path / "out"))
        .filter("bin_id = 'huge'")
        .count()
        == 10
    )
    with pytest.raises(FileExistsError):
        write_bin_fasta(members_df, str(tmp_path / "out"))
