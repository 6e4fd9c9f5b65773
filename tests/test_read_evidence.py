"""Test detection of simulated allele mixtures, mutations and misjoins in synthetic sequences."""

import random

import numpy as np
import pytest

from strandloom.functions.mixtures import fit_mixtures
from strandloom.operators import alleles, assembly_checks, mutations
from strandloom.plans.catalog import JOBS
from tests.support.accuracy import assert_maximum_likelihood
from tests.support.brute_force import count_allele_ties
from tests.support.compare import assert_same_rows, read_csv_rows, read_folder_lines
from tests.support.sequences import encode, random_dna, rc, substitute
from tests.support.tables import table


def make_read_pairs(spark, fragments, quality="F" * 100):
    rows = [
        ("s", f"r{n}", seq[:100], quality, rc(seq)[:100], "F" * 100)
        for n, seq in enumerate(fragments)
    ]
    return table(spark, rows, "sample_name read_id seq1 qual1 seq2 qual2")


@pytest.mark.parametrize("seed", range(5))
def test_fit_mixtures_converges_quickly_for_near_identical_alleles(seed):
    rng, evaluations = np.random.default_rng(seed), []
    likelihoods = (rng.random((60, 25)) < 0.9) / rng.integers(860, 864, 25)
    pair_counts = rng.integers(1, 200, 60)

    def evaluate(weights):
        evaluations.append(weights)
        return pair_counts / (likelihoods @ weights) @ likelihoods, np.full(
            25, pair_counts @ np.log(likelihoods @ weights) / 25
        )

    weights = fit_mixtures(
        np.full(25, pair_counts.sum() / 25), np.zeros(25, int), evaluate, 1e-7
    )
    assert evaluate(weights)[0].max() < 1 + 1e-6 and weights.sum() == pytest.approx(
        pair_counts.sum()
    )
    assert len(evaluations) < 10_000


def test_recovers_simulated_mixture_within_three_percentage_points(spark):
    rng = random.Random(1)
    gene = random_dna(rng, 600)
    allele_seqs = {
        "a": gene,
        "b": substitute(gene, 250),
        "c": substitute(gene, 350),
        "absent": substitute(gene, 300),
    }
    allele_seqs |= dict.fromkeys(("twin1", "twin2"), random_dna(rng, 600))
    expected_pct = {"a": 50, "b": 25, "c": 15, "absent": 0, "twin1": 5, "twin2": 5}
    pairs_df = make_read_pairs(
        spark,
        [
            allele_seqs[ref_id][rng.randrange(401) :][:200]
            for ref_id in expected_pct
            for _ in range(30 * expected_pct[ref_id])
        ],
    )
    references_df = table(
        spark,
        [(ref_id, "1", seq) for ref_id, seq in allele_seqs.items()],
        "ref_id aro_id seq",
    )
    estimates = alleles.estimate_allele_abundance(
        alleles.build_equivalence_classes(pairs_df, references_df), references_df
    ).collect()
    assert {row.ref_id: row.pct_copies for row in estimates} == pytest.approx(
        expected_pct, abs=3
    )
    assert_maximum_likelihood(
        estimates, count_allele_ties(pairs_df.collect(), allele_seqs), allele_seqs
    )


def test_mixture_over_task_row_limit_is_fitted_with_joins(spark, set_limits):
    set_limits(task_rows=4)
    allele_seqs = {"a": "A" * 100, "b": "A" * 200, "c": "A" * 200, "d": "A" * 50}
    class_counts = {
        ("s", frozenset(eq_class)): count
        for eq_class, count in {"a": 90, "bc": 60, "abc": 10, "d": 7}.items()
    }
    rows = [
        ("s", "".join(sorted(eq_class)), len(eq_class), count, ref_id)
        for (_, eq_class), count in class_counts.items()
        for ref_id in eq_class
    ]
    references_df = table(
        spark,
        [(ref_id, "1", seq) for ref_id, seq in allele_seqs.items()],
        "ref_id aro_id seq",
    )
    estimates_df = alleles.estimate_allele_abundance(
        table(spark, rows, "sample_name tie rivals pairs ref_id"), references_df
    )
    assert_maximum_likelihood(estimates_df.collect(), class_counts, allele_seqs)


def test_misjoins_include_chimeras_inversions_and_relocations_but_not_circular_wraparound(
    spark,
):
    rng = random.Random(3)
    genome_a = random_dna(rng, 6_000)
    genome_b = random_dna(rng, 3_000)
    contigs = {
        "circle": genome_a[-400:] + genome_a[:400],
        "deletion": genome_a[1_000:1_300] + "N" + genome_a[2_301:2_600],
        "errors": rc(substitute(genome_b[:2_500], 1_000, 2_100)).lower(),
        "jump": genome_a[1_000:1_300] + "N" + genome_a[2_302:2_600],
        "inversion": genome_a[3_000:3_300] + "N" + rc(genome_a[3_300:3_600]),
        "chimera": genome_a[4_000:4_300] + "N" + genome_b[2_400:2_700],
        "scrap": genome_a[5_000:5_129],
    }
    blocks_df = assembly_checks.find_aligned_blocks(
        table(
            spark,
            [("s", *item) for item in contigs.items()],
            "sample_name contig_id seq",
        ),
        table(spark, [("one", genome_a), ("other", genome_b)], "ref_id seq"),
    )
    assert {row.contig_id for row in blocks_df.collect() if row.misjoined} == {
        "jump",
        "inversion",
        "chimera",
    }
    expected = [
        ("s", "one", 5, 3, 2_897, 0, 2_299, 2_299 / 60, None),
        ("s", "other", 2, 1, 2_800, 2, 2_700, 90.0, 2_500),
    ]
    assert_same_rows(assembly_checks.compute_genome_recovery(blocks_df), expected)


def test_written_alignments_and_gene_reports_include_mapq(spark, small_dir, tmp_path):
    mapq_df = JOBS["read_mapping_quality"](spark, small_dir, str(tmp_path))
    rows = mapq_df.filter("sample_name = 's1' AND db_name = 'arg_dna'").collect()
    sam_lines = read_folder_lines(
        tmp_path / "alignments" / "sample_name=s1" / "db_name=arg_dna"
    )
    assert sorted(
        int(line.split("\t")[4]) for line in sam_lines if line[0] != "@"
    ) == sorted(row.mapq for row in rows)
    fully_mapped_mapqs = [
        row.mapq
        for row in rows
        if row.completely_mapped and row.target_id in ("R3000001", "R1b")
    ]
    header, gene_rows = read_csv_rows(
        tmp_path / "gene_mapping" / "sample_name=s1", "\t"
    )
    (gene,) = (dict(zip(header, row)) for row in gene_rows if row[0] == "3000001")
    assert (
        int(gene["Completely Mapped Reads"]) == len(fully_mapped_mapqs)
        and min(fully_mapped_mapqs) == 0 < max(fully_mapped_mapqs) < 60
    )
    assert float(gene["Average MAPQ (Completely Mapped Reads)"]) == pytest.approx(
        np.mean(fully_mapped_mapqs)
    )
