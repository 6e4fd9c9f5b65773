"""Accuracy checks that compare estimates and predictions with the ground truth, one per job.

Each check takes the job's collected rows and the study's ``BruteForce`` reference.
"""

import math
from collections import Counter
from itertools import combinations
from statistics import mean

from tests.support.brute_force import (
    group_by_keys,
    n50,
    search,
    count_allele_ties,
    unitigs,
)
from tests.support.sequences import kmer_set, rc, translate, windows


def _assembly_kmers(truth):
    by_sample = group_by_keys(truth.contigs, 0)
    return {
        s: kmer_set(map(truth.contigs.get, keys), 21) for s, keys in by_sample.items()
    }


def approx_distinct_kmers(rows, truth):
    reads = group_by_keys(truth.rows("valid_reads"), "sample_name")
    totals = {
        s: sum(len(windows(r["seq"], 31)) for r in sample_reads)
        for s, sample_reads in reads.items()
    }
    assert {row.sample_name: row.total_kmers for row in rows} == +Counter(totals)
    for row in rows:
        exact = len(kmer_set((read["seq"] for read in reads[row.sample_name]), 31))
        assert abs(row.distinct_kmers - exact) <= max(2, 0.05 * exact)


def approx_sample_similarity(rows, truth):
    kmer_sets = {
        sample: kmers for sample, kmers in _assembly_kmers(truth).items() if kmers
    }
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(kmer_sets), 2))
    for sample_a, sample_b, estimate in rows:
        shared = len(kmer_sets[sample_a] & kmer_sets[sample_b])
        exact = shared / (len(kmer_sets[sample_a]) + len(kmer_sets[sample_b]) - shared)
        assert 0 <= estimate <= 1 and abs(estimate - exact) <= 0.005 + exact / 10


def approx_genome_screen(rows, truth):
    estimates = {(row.sample_name, row.ref_id): row.containment for row in rows}
    assert all(row.taxid == truth.refs[row.ref_id]["taxid"] for row in rows)
    for sample, kmers in _assembly_kmers(truth).items():
        for genome, genome_kmers in truth.genome_kmers.items():
            exact = len(kmers & genome_kmers) / len(genome_kmers)
            if (sample, genome) in estimates:
                assert 0.2 <= estimates[sample, genome] <= 1
                assert abs(estimates[sample, genome] - exact) <= 0.05
            else:
                assert exact < 0.25


def approx_insert_sizes(rows, truth):
    records = (
        r
        for r in truth.rows("alignments")
        if r["db_name"] == "assembly" and r["flag"] & 2310 == 2 and r["tlen"] > 0
    )
    sizes = {
        s: [r["tlen"] for r in group]
        for s, group in group_by_keys(records, "sample_name").items()
    }
    assert {row.sample_name: row.pairs for row in rows} == {
        s: len(v) for s, v in sizes.items()
    }
    for sample, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, value in zip((0.05, 0.5, 0.95), estimates):
            assert value in sizes[sample]
            assert mean(size < value for size in sizes[sample]) <= quantile + 0.01
            assert mean(size <= value for size in sizes[sample]) >= quantile - 0.01


def approx_composition_neighbors(rows, truth):
    by_contig = group_by_keys(sorted(rows), "sample_name", "contig_id")
    in_top_k = []
    for contig, profile in truth.profiles.items():
        distances = {
            other[1]: math.dist(profile, other_profile)
            for other, other_profile in truth.profiles.items()
            if other[0] == contig[0] and other != contig
        }
        top_k_distances, neighbors = sorted(distances.values())[:5], by_contig[contig]
        assert [row.neighbor_rank for row in neighbors] == list(
            range(1, len(top_k_distances) + 1)
        )
        assert neighbors == sorted(
            neighbors, key=lambda row: (row.distance, row.neighbor_id)
        )
        assert len({row.neighbor_id for row in neighbors}) == len(neighbors)
        for row in neighbors:
            assert math.isclose(row.distance, distances[row.neighbor_id], rel_tol=1e-6)
            in_top_k.append(row.distance <= top_k_distances[-1] * (1 + 1e-9))
    assert mean(in_top_k) >= 0.9


def _assert_covers_long_contigs(rows, truth):
    expected_split = {
        key: len(seq) % 5 == 0 for key, seq in truth.contigs.items() if len(seq) >= 1500
    }
    assert {row[:2]: row.held_out for row in rows} == expected_split and len(
        rows
    ) == len(expected_split)
    assert all(0 <= row.confidence <= 1 for row in rows)


def learn_contig_genus(rows, truth):
    _assert_covers_long_contigs(rows, truth)
    genera = {
        (r["sample_name"], r["contig_id"]): r["taxid"]
        for r in truth.rows("contig_ranks")
        if r["taxon_rank"] == "genus"
    }
    assert all(row.label_taxid == genera.get(row[:2]) for row in rows)
    assert {r.predicted_taxid for r in rows} <= {
        r.label_taxid for r in rows if not r.held_out
    }
    correct = [
        r.predicted_taxid == r.label_taxid for r in rows if r.held_out and r.label_taxid
    ]
    if len(correct) >= 40:
        assert mean(correct) >= (0.8 if len(correct) >= 400 else 0.65)


def learn_mobile_elements(rows, truth):
    _assert_covers_long_contigs(rows, truth)
    held_out = (row for row in rows if row.held_out and row.marker_label)
    for label, label_rows in group_by_keys(held_out, "marker_label").items():
        if len(label_rows) >= 20:
            assert mean(row.predicted_label == label for row in label_rows) >= 0.6


def learn_bin_completeness(rows, truth):
    reported = {
        (r["sample_name"], r["bin_id"]): r["completeness"]
        for r in truth.rows("bin_summary")
    }
    expected_split = {
        (r["sample_name"], r["bin_id"]): r["bin_size"] % 5 == 0
        for r in truth.rows("bin_sizes")
    }
    assert {row[:2]: row.held_out for row in rows} == expected_split
    assert all(row.reported_completeness == reported.get(row[:2]) for row in rows)
    assert all(0 <= row.predicted_completeness <= 100 for row in rows)
    labelled = group_by_keys(
        (row for row in rows if row.reported_completeness is not None), "held_out"
    )
    if len(labelled[True]) >= 30:
        train_mean = mean(row.reported_completeness for row in labelled[False])
        mae = mean(
            abs(r.reported_completeness - r.predicted_completeness)
            for r in labelled[True]
        )
        assert mae <= 0.6 * mean(
            abs(r.reported_completeness - train_mean) for r in labelled[True]
        )


def learn_gene_model(rows, truth):
    """Check that genes are valid ORFs, most known proteins are kept and at least 25% of candidates are dropped."""
    for row in rows:
        bases = truth.contigs[row.sample_name, row.contig_id][
            row.start_pos - 1 : row.end_pos
        ].upper()
        assert (
            translate(bases if row.strand == "+" else rc(bases))[1:]
            == row.protein[1:] + "*"
        )
    known_suffixes = {seq[-12:] for seq in truth.database("taxon_protein").values()}
    known_count = sum(
        gene["protein"][-12:] in known_suffixes for gene in truth.predict_genes
    )
    assert sum(row.protein[-12:] in known_suffixes for row in rows) >= 0.8 * known_count
    assert len(rows) <= 0.75 * len(truth.predict_genes)


def assemble_multi_k(rows, truth):
    """Check that the assembly is at least as long as the single-k one and uses only k-mers from the reads."""
    assert sum(row.contig_len for row in rows) >= sum(
        r["contig_len"] for r in truth.assemble_contigs
    )
    assert len({(row.sample_name, row.contig_id) for row in rows}) == len(rows)
    pairs = group_by_keys(truth.host_free, "sample_name")
    for sample, contigs in group_by_keys(rows, "sample_name").items():
        read_kmers = kmer_set(
            (pair[mate] for pair in pairs[sample] for mate in ("seq1", "seq2")), 21
        )
        assert kmer_set((row.seq for row in contigs), 21) <= read_kmers


def assemble_controls(rows, truth):
    """Check that each control assembly exceeds the single-k N50 and uses only k-mers from its reads."""
    contigs = group_by_keys(rows, "sample_name")
    for sample, pairs in group_by_keys(
        truth.rows("control_reads"), "sample_name"
    ).items():
        reads = [pair[mate] for pair in pairs for mate in ("seq1", "seq2")]
        single_k_lengths = [len(seq) for seq in unitigs(reads) if len(seq) >= 300]
        assert n50([row.contig_len for row in contigs[sample]]) > n50(single_k_lengths)
        assert kmer_set((row.seq for row in contigs[sample]), 21) <= kmer_set(reads, 21)


def evaluate_control_assemblies(rows, truth):
    """Check that every control matches a known genome, with few misjoins and a strain-level mismatch rate."""
    assert {row.sample_name for row in rows} == {
        pair["sample_name"] for pair in truth.rows("control_reads")
    }
    assert sum(row.misjoined_contigs for row in rows) <= 0.05 * sum(
        row.contigs for row in rows
    )
    assert sum(row.mismatches for row in rows) <= 0.05 * sum(
        row.aligned_bases for row in rows
    )


def _assert_improves_on_gapless(rows, gapless_hits):
    """Check that at least 99% of queries with a strong gapless best hit match or exceed its score."""
    best_scores = {
        (row.sample_name, row.query_id): row.score for row in rows if row.hit_order == 1
    }
    strong_hits = [h for h in gapless_hits if h["hit_order"] == 1 and h["score"] > 150]
    assert (
        mean(
            best_scores.get((h["sample_name"], h["query_id"]), 0) >= h["score"]
            for h in strong_hits
        )
        >= 0.99
    )


def search_proteins_gapped(rows, truth):
    _assert_improves_on_gapless(rows, truth.search_resistance_proteins)


def search_catalog_proteins(rows, truth):
    proteins = [
        row | {"gene_id": str(row["protein_id"]), "protein": row["seq"].upper()}
        for row in truth.rows("catalog_proteins")
        if row["seq"]
    ]
    _assert_improves_on_gapless(rows, search(proteins, truth.database("arg_protein")))


def assert_maximum_likelihood(rows, tie_counts, alleles):
    """Check pair counts, likelihood convergence within 1e-6 and equal estimates for indistinguishable alleles."""
    estimates = {(row.sample_name, row.ref_id): row for row in rows}
    assert estimates.keys() == {
        (sample, name) for sample, names in tie_counts for name in names
    }
    copies = {
        key: row.est_pairs / len(alleles[key[1]]) for key, row in estimates.items()
    }
    by_evidence = {}
    for (sample, name), row in estimates.items():
        allele_ties = {
            names: pairs
            for (other, names), pairs in tie_counts.items()
            if other == sample and name in names
        }
        assert (
            allele_ties.get(frozenset([name]), 0) == row.unique_pairs <= row.est_pairs
        )
        assert sum(allele_ties.values()) == row.candidate_pairs >= row.est_pairs
        gradient = sum(
            pairs / sum(copies[sample, candidate] for candidate in names)
            for names, pairs in allele_ties.items()
        )
        assert gradient / len(alleles[name]) < 1 + 1e-6
        assert (
            by_evidence.setdefault(
                (sample, len(alleles[name]), *allele_ties), row.est_pairs
            )
            == row.est_pairs
        )
    for sample, keys in group_by_keys(estimates, 0).items():
        total_pairs = sum(
            pairs for (other, _), pairs in tie_counts.items() if other == sample
        )
        assert math.isclose(sum(estimates[key].est_pairs for key in keys), total_pairs)
        total_copies = sum(map(copies.get, keys))
        assert all(
            math.isclose(estimates[key].pct_copies, 100 * copies[key] / total_copies)
            for key in keys
        )


def resistance_allele_abundance(rows, truth):
    alleles = truth.database("arg_dna")
    assert_maximum_likelihood(
        rows, count_allele_ties(truth.host_free, alleles), alleles
    )


def analyze_project_sensitive(rows, truth):
    """Check that valid samples reach the single-k base total and each contig's lists match its counts."""
    valid_samples = {
        row["sample_name"]
        for row in truth.rows("validate_sample_sheet")
        if row["status"] == "ok"
    }
    single_k_bases = sum(
        row["contig_len"]
        for row in truth.assemble_contigs
        if row["sample_name"] in valid_samples
    )
    assert {row.sample_name for row in rows} <= valid_samples and sum(
        len(row.seq) for row in rows
    ) >= single_k_bases
    assert any(row.args for row in rows) and any(row.classification for row in rows)
    for row in rows:
        proteins, aro_ids = (
            field.split(";") if field else [] for field in (row.proteins, row.aro_ids)
        )
        assert len(aro_ids) == row.args <= row.genes == len(
            proteins
        ) and proteins == sorted(proteins)
        frames = " ".join(
            translate(strand[frame:])
            for strand in (row.seq, rc(row.seq))
            for frame in range(3)
        )
        assert all(f"{protein[1:]}*" in frames for protein in proteins)
        assert (row.bin_id is None) == (row.is_mag is None)


CHECKS = {
    check.__name__: check
    for check in (
        approx_distinct_kmers,
        approx_sample_similarity,
        approx_genome_screen,
        approx_insert_sizes,
        approx_composition_neighbors,
        learn_contig_genus,
        learn_mobile_elements,
        learn_bin_completeness,
        learn_gene_model,
        assemble_multi_k,
        assemble_controls,
        evaluate_control_assemblies,
        search_proteins_gapped,
        search_catalog_proteins,
        resistance_allele_abundance,
        analyze_project_sensitive,
    )
}
