"""Test operators against hand-computed expected results."""

import pytest

from strandloom.operators import bins, contigs, coverage, reads, taxonomy
from strandloom.operators import resistance_calls as calling
from strandloom.operators import resistance_counts as counts
from strandloom.plans import inputs, read_jobs
from strandloom.settings import ReadFilter
from tests.support.compare import assert_same_rows


def filter_sample_s1(df):
    return df.filter("sample_name = 's1'")


def test_annotate_args_covers_each_selection_branch(study):
    calls_df = calling.annotate_args(
        filter_sample_s1(inputs.load_resistance_hits(study)), study.ontology
    )
    assert_same_rows(
        calls_df.select("query_id", "contig_id", "aro_id", "rescued", "aro_name"),
        [
            ("k30_1_1", "k30_1", "3000001", False, "geneA"),
            ("k30_1_2", "k30_1", "3000003", False, "GENEA"),
            ("k30_1_4", "k30_1", "0300005", False, "geneA"),
            ("k30_2_1", "k30_2", "3000001", True, "geneA"),
            ("k30_2_4", "k30_2", "3000003", True, "GENEA"),
            ("k30_3_1", "k30_3", "3000004", True, "geneD"),
            ("k30_4_1", "k30_4", "3999999", False, None),
            ("k30_11_1", "k30_11", "3000002", False, 'gene(6\')-B.1, "x"'),
            ("scaffold", "scaffold", "3000002", True, 'gene(6\')-B.1, "x"'),
        ],
    )


def test_matrix_can_keep_unclassified_contigs(study):
    profiles_df = filter_sample_s1(
        counts.contig_profiles(inputs.resistance_calls(study), "drug_class")
    )
    matrix_df = counts.join_contig_taxa(
        profiles_df, inputs.contig_taxa(study), keep_unclassified=True
    )
    rows_by_contig = {
        row.contig_id: (row.taxon_level, row.args, row.counts)
        for row in matrix_df.collect()
    }
    assert rows_by_contig["k30_1"] == ("species", 3, {"penam": 2, "cephalosporin": 1})
    assert rows_by_contig["k30_3"] == (None, 1, {"glycopeptide": 1, "Penam": 1})
    assert rows_by_contig["k30_4"] == ("species", 1, {})


def test_strains_roll_up_to_species_when_enabled(study):
    taxa_df = taxonomy.contig_taxa(
        study.taxon_calls, taxonomy.taxon_paths(study.taxonomy), study.contigs, True
    )
    strain_row = filter_sample_s1(taxa_df).filter("contig_id = 'k30_3'").first()
    assert (strain_row.taxon_level, strain_row.classification) == (
        "species",
        "Alphella prima",
    )


def test_taxon_paths_handle_deep_lineages_and_cycles(spark, study):
    chain_rows = [(n, max(n - 1, 0), "no rank", []) for n in range(140)]
    cycle_rows = [(1_000 + n, 1_000 + (n + 1) % 30, "no rank", []) for n in range(31)]
    paths_df = taxonomy.taxon_paths(
        spark.createDataFrame(chain_rows + cycle_rows, study.taxonomy.schema)
    )
    paths_by_taxid = {
        row.taxid: [node.taxid for node in row.path] for row in paths_df.collect()
    }
    assert paths_by_taxid[139] == list(range(139, -1, -1))
    assert paths_by_taxid[1_000] == list(range(1_000, 1_030))
    assert paths_by_taxid[1_030] == [1_030, *range(1_001, 1_030), 1_000]


def test_run_metrics_include_all_logged_metrics(spark, small_dir):
    metrics = dict(
        filter_sample_s1(read_jobs.run_metrics(spark, small_dir))
        .select("metric", "value")
        .collect()
    )
    assert len(metrics) == 11
    assert [
        metrics[name] for name in ("reads_after_human", "contigs", "assembled_reads")
    ] == [700, 5, 630]


def test_n50_threshold_is_inclusive(spark):
    rows = [
        ("s", f"c{n}", "A" * length)
        for n, length in enumerate([1_000, 400, 300, 300, 299])
    ]
    stats_df = contigs.assembly_stats(
        spark.createDataFrame(rows, ["sample_name", "contig_id", "seq"])
    )
    assert_same_rows(stats_df, [("s", 1, 4, 2_000, 1_000, 500, 1_000)])


def test_depth_of_two_overlapping_reads(spark):
    schema = (
        "sample_name string, rname string, flag int, pos bigint, cigar string, nm int"
    )
    alignments_df = spark.createDataFrame(
        [("s", "c", 0, 1, "4M", 0), ("s", "c", 16, 3, "2=1I2=", 0)], schema
    )
    assert_same_rows(
        coverage.compute_depth_runs(alignments_df),
        [("s", "c", *run) for run in ((0, 2, 1), (2, 4, 2), (4, 6, 1))],
    )
    lengths_df = spark.createDataFrame(
        [("s", "c", 10)], ["sample_name", "contig_id", "contig_len"]
    )
    assert_same_rows(
        coverage.compute_contig_depth(alignments_df, lengths_df, end_trim=0),
        [("s", "c", 10, 0.8, 0.8, 5.6 / 9)],
    )


def test_mag_bounds_are_inclusive(spark):
    quality_rows = [(50.0, 30.0), (49.99, 0.0), (99.0, 30.01), (None, None)]
    is_mag_df = spark.createDataFrame(
        quality_rows, ["completeness", "contamination"]
    ).selectExpr(bins.is_mag())
    assert [row[0] for row in is_mag_df.collect()] == [True, False, False, False]


def test_trims_front_adapter_and_preceding_bases(spark):
    read_df = spark.createDataFrame(
        [("ACTTTTGCATGCTGT", "abcdefghijklmno")], ["seq", "qual"]
    )
    assert_same_rows(
        reads.trim_adapters(read_df, ReadFilter(front_adapter="TTTT")),
        [("GCATG", "ghijk")],
    )


def test_pair_mates_does_not_mix_fields_of_conflicting_duplicates(spark):
    duplicate_rows = [("s", "r", 1, "TT", "!!"), ("s", "r", 1, "AAAA", "FFFF")]
    pairs_df = reads.pair_mates(
        spark.createDataFrame(
            duplicate_rows, ["sample_name", "read_id", "mate", "seq", "qual"]
        )
    )
    assert_same_rows(pairs_df, [("s", "r", "TT", "!!", None, None)])
