"""Test worked examples against hand-computed expected results. All reads, reports and names are synthetic."""

import json

import pytest

from strandloom import schemas
from strandloom.cli import main
from strandloom.operators import resistance_calls
from strandloom.plans.catalog import JOBS
from strandloom.workflows.from_result_files import import_study_files
from strandloom.workflows.project import Project
from tests.support import small_study
from tests.support.compare import (
    assert_same_rows,
    read_csv_rows,
    list_data_files,
    read_file_lines,
    read_folder_lines,
)
from tests.support.text_files import write_text


def run_job_on_tables(spark, folder, job_name, **tables):
    small_study.write_tables(tables, folder)
    return JOBS[job_name](spark, str(folder))


def pairs(**first_mates):
    """Build raw read rows, pairing each first mate with a second mate that passes all filters."""
    mate_pairs = (
        ((1, *read), (2, "AT" * 20, "I" * 40)) for read in first_mates.values()
    )
    return [
        ("s", read_id, *mate, None)
        for read_id, pair in zip(first_mates, mate_pairs)
        for mate in pair
    ]


def test_trimming_and_filtering_boundary_values(spark, tmp_path):
    insert_seq = "AT" * 15
    reads = pairs(
        exactly_30=(insert_seq, "5" * 30),
        only_29=(insert_seq[1:], "5" * 29),
        adapter_start_4=(insert_seq + "CTGT", "I" * 34),
        adapter_start_3=(insert_seq + "CTG", "I" * 33),
        whole_adapter=(insert_seq + small_study.ADAPTER + "AA", "I" * 51),
        ten_g=(insert_seq + "G" * 10, "I" * 40),
        nine_g=(insert_seq + "G" * 9, "I" * 39),
        low_40_percent=(insert_seq, "4" * 12 + "5" * 18),
        low_43_percent=(insert_seq, "4" * 13 + "5" * 17),
        five_n=("N" * 5 + insert_seq, "I" * 35),
        six_n=("N" * 6 + insert_seq, "I" * 36),
    )
    lengths_df = run_job_on_tables(
        spark, tmp_path, "clean_reads", raw_reads=reads
    ).selectExpr("read_id", "length(seq1)")
    assert dict(lengths_df.collect()) == {
        "exactly_30": 30,
        "adapter_start_4": 30,
        "adapter_start_3": 33,
        "whole_adapter": 30,
        "ten_g": 30,
        "nine_g": 39,
        "low_40_percent": 30,
        "five_n": 35,
    }


def test_position_profile_counts_only_reads_covering_each_position(spark, tmp_path):
    reads = [
        ("s", "a", 1, "aCTGTCTCTTATA", "+" + "I" * 12, None),
        ("s", "b", 1, "G.", "?5", None),
    ] * 2
    profile_df = run_job_on_tables(
        spark, tmp_path, "position_profile", raw_reads=reads
    ).filter("base_pos <= 3")
    assert_same_rows(
        profile_df.drop("sample_name", "mate"),
        [
            ("before", 1, 2, 20.0, 0.5, 0.0, 0.5, 0.0, 0.0, 0.0),
            ("before", 2, 2, 30.0, 0.0, 0.5, 0.0, 0.0, 0.5, 0.5),
            ("before", 3, 1, 40.0, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0),
        ],
    )


def test_cohort_qc_pools_lanes_but_counts_duplicates_per_lane(spark, tmp_path):
    reads = pairs(
        a=("AC" * 20, "I" * 40),
        b=("AC" * 20, "I" * 40),
        short=("AC", "II"),
        poor=("AC" * 20, "#" * 40),
    )
    lane_reads = [
        (name, *read[1:]) for name in ("x_S1", "x.2.gz") for read in reads
    ] + [("y_s", *reads[4][1:])]
    qc_df = run_job_on_tables(spark, tmp_path, "cohort_qc", raw_reads=lane_reads)
    assert_same_rows(qc_df, [("x", 2, 16, 8, 50.0, 50.0), ("y_s", 1, 1, 0, 0.0, None)])


def test_reports_rejected_binner_lines_with_reason(spark, small_dir, tmp_path):
    JOBS["import_binnings"](spark, small_dir, str(tmp_path))
    assert sorted(
        row[-2:] for row in read_csv_rows(tmp_path / "rejected_lines")[1]
    ) == [
        [" ", "blank_line"],
        ["k30_1", "unknown_binner"],
        ["k30_10", "bad_file_name"],
        ["k30_11 flag=0 ", "bad_line"],
        ["k30_11 flag=0 len=9,", "bad_line"],
        ["k30_999", "unknown_contig"],
    ]


def test_rescue_near_best_excludes_nan_identity_and_bitscore(spark):
    nan = float("nan")
    cases = {
        "edge": (100.0, 99.0, 99.0),
        "below": (100.0, 98.9, 99.0),
        "nan_identity": (100.0, nan, 99.0),
    }
    cases |= {
        "nan_score": (100.0, 99.0, nan),
        "nan_first": (nan, 99.0, 99.0),
        "all_nan": (nan, nan, nan),
    }
    rows = [
        ("s", query_id, 1, "other", top_score, top_score)
        for query_id, (top_score, *_) in cases.items()
    ]
    rows += [
        ("s", query_id, 2, "CARD:1", *card_scores)
        for query_id, (_, *card_scores) in cases.items()
    ]
    hits_df = spark.createDataFrame(
        rows, [*schemas.QUERY, "line_no", "target_id", "pident", "bitscore"]
    )
    assert [
        hit.query_id for hit in resistance_calls.rescue_near_best(hits_df).collect()
    ] == ["edge"]


def test_bin_taxonomy_uses_only_listed_summaries_and_writes_table_per_sample(
    spark, small_dir, tmp_path
):
    bin_taxa_df = JOBS["bin_taxonomy"](spark, small_dir, str(tmp_path))
    assert_same_rows(
        bin_taxa_df, [("s1", "metabat_bin_1", "s__A p", "G100", None, 99.5, None, None)]
    )
    header, _ = read_csv_rows(tmp_path / "bin_taxonomy" / "sample_name=s1")
    assert read_csv_rows(tmp_path / "bin_taxonomy" / "sample_name=s10") == (header, [])


def test_imported_gene_reports_are_ranked_and_written_in_order(
    spark, small_dir, tmp_path
):
    JOBS["rank_read_resistance_reports"](spark, small_dir, str(tmp_path))
    header, rows = read_csv_rows(tmp_path / "read_resistance" / "sample_name=s1")
    assert header[:4] == [
        "ARO Accession",
        "ARO Term",
        "All Mapped Reads",
        "Average Percent Coverage",
    ]
    assert [row[:4] for row in rows] == [
        ["3000002", 'gene "x"', "30", "90.0"],
        ["3000001", "geneA", "12", "90.0"],
        ["3000001", "geneA", "12", "90.0"],
        ["0300005", "", "12", "90.0"],
        ["", "nameless", "", "90.0"],
        ["3000004", "geneD", "", "15.01"],
    ]
    assert read_csv_rows(tmp_path / "read_resistance" / "sample_name=s10") == (
        header,
        [],
    )


def test_merges_count_files_from_two_releases_into_one_matrix(
    spark, small_dir, tmp_path
):
    JOBS["merge_count_files"](spark, small_dir, str(tmp_path))
    header, rows = read_csv_rows(tmp_path / "gene_matrix_all_possible")
    assert header[5:] == [
        "#ARGs",
        "GENEA",
        'gene(6\')-B.1, "x"',
        "geneA",
        "never",
        "unseen",
    ]
    assert [[row[1], *row[5:]] for row in rows] == [
        ["k30_1", *"310200"],
        ["k30_2", *"004000"],
    ]
    assert read_csv_rows(tmp_path / "gene_matrix_all_present")[0] == header[:-2]


def test_reports_remaining_pairs_after_each_host_filter(spark, small_dir, tmp_path):
    outcomes_df = JOBS["deplete_hosts"](spark, small_dir, str(tmp_path)).filter(
        "sample_name = 's1'"
    )
    counts = dict(outcomes_df.groupBy("fate").count().collect())
    header, rows = read_csv_rows(tmp_path / "surviving_pairs")
    assert header == ["sample_name", "pairs", "after_host", "after_human"]
    assert [
        "s1",
        *map(
            str,
            (sum(counts.values()), counts["kept"] + counts["human"], counts["kept"]),
        ),
    ] in rows


def test_only_pairs_with_both_mates_unmapped_are_written(spark, tmp_path):
    sam_flags = [
        ("both", 77),
        ("both", 141),
        ("lone", 77),
        ("failed", 589),
        ("failed", 653),
        ("half", 69),
        ("half", 137),
    ]
    records = [
        ("s", "human", read_id, flag, "*", 0, 0, "*", "*", 0, 0, "ACGT", "IIII", None)
        for read_id, flag in sam_flags
    ]
    small_study.write_tables({"alignments": records}, tmp_path)
    JOBS["extract_unmapped_pairs"](spark, str(tmp_path), str(tmp_path))
    assert read_csv_rows(tmp_path / "pairs_written") == (
        ["sample_name", "db_name", "pairs"],
        [["s", "human", "1"]],
    )
    assert (
        read_folder_lines(tmp_path / "unmapped_reads")
        == ["@both", "ACGT", "+", "IIII"] * 2
    )


def test_import_results_builds_final_tables_from_tool_outputs(spark, tmp_path):
    summary_lines = "3\tViruses\nNA\tunassigned\n\nNA\tunclassified\n"
    input_files = {
        "ontology.json": json.dumps(
            {"1": {"ARO_name": "geneA", "classes": "penam; unused"}}
        ),
        "contigs/007/a.fa.gz": ">c1 len=900\nACGT\n>c2\nAC\n>c3 len=5\nA\n",
        "contig_calls/007/calls": "C\tc1\t100\nC\tc2\t10\nC\tc3\t3\nU\tc4\t0\nC\tcut\n",
        "species_abundance/007/a.tsv": f"taxon_id\ttaxon_name\n100\tAlphella prima\n100\tlater\n{summary_lines}",
        "genus_abundance/007/a.tsv.gz": f"taxon_id\ttaxon_name\n10\tAlphella\n100\tboth ranks\n{summary_lines}",
        "depth/007/run1/d.tsv": "totalAvgDepth\tcontigName\n4.5\tc1\nNA\tc2\n1\t\n",
        "depth/007/run0/cut.tsv.gz": "totalAvgDepth\tcontigName\n"
        + "".join(f"{n}\tc1\n" for n in range(99)),
        "arg_calls/007/a.csv": "contig,query,ARO_name,classes\r\n"
        'c1,g1,geneA,penam\r\nc1,g2,"new, ""x""",penam; novel\r\n',
        "metabat/007/bin.2": "c1\nc9\n",
        "bin_quality/007/q.tsv": "Name\tCompleteness\tContamination\nmetabat_bin_2.fa\t80\t1\n",
        "qc_json/empty sample/qc.json": json.dumps(
            {"summary": {"before_filtering": {"total_reads": 8}}}
        ),
    }
    for relative_path, content in input_files.items():
        write_text(tmp_path / "in" / relative_path, content)
    truncated_file = tmp_path / "in" / "depth/007/run0/cut.tsv.gz"
    truncated_file.write_bytes(truncated_file.read_bytes()[:-40])
    main(
        [
            "import-results",
            "--results",
            str(tmp_path / "in"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    annotated_contigs_df = import_study_files(
        Project(spark, str(tmp_path / "out")), str(tmp_path / "in")
    )
    assert_same_rows(
        annotated_contigs_df,
        [
            ("007", "c1", 900, "species", "Alphella prima", 4.5, 2, "metabat_bin_2"),
            ("007", "c2", None, "genus", "Alphella", None, 0, None),
        ],
    )
    results_dir = tmp_path / "out" / "results"
    header, rows = read_csv_rows(results_dir / "drug_class_matrix_all_possible")
    assert header[5:] == ["#ARGs", "novel", "penam", "unused"] and [
        row[5:] for row in rows
    ] == [list("2120")]
    assert read_csv_rows(results_dir / "gene_matrix_all_present")[0][6:] == [
        "geneA",
        'new, "x"',
    ]
    assert read_csv_rows(results_dir / "unreadable_files")[1] == [
        ["007", "depth", "run0/cut.tsv", "unreadable_file"]
    ]
    skipped_lines = sorted(
        row[-2:] for row in read_csv_rows(results_dir / "skipped_lines")[1]
    )
    assert skipped_lines == [
        ["3", "repeated_key"],
        ["4", "missing_key"],
        ["C\tcut", "bad_line"],
        ["c9", "unknown_contig"],
    ]
    (header_only_file,) = list_data_files(
        results_dir / "classified_contigs" / "sample_name=empty sample"
    )
    assert read_file_lines(header_only_file) == [
        "contig,contig_len,level,classification"
    ]
    assert [row[:2] for row in read_csv_rows(results_dir / "quality_summary")[1]] == [
        ["empty sample", "8"]
    ]

    write_text(tmp_path / "in" / "metabat/007/bin.3", "c2\n")
    with pytest.raises(ValueError, match="other inputs"):
        import_study_files(Project(spark, str(tmp_path / "out")), str(tmp_path / "in"))
