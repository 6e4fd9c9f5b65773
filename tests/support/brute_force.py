"""Pure-Python reference implementations of the sequence and graph analyses, written for clarity over speed."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa

from strandloom.functions.scoring import RESIDUE_CODES, SUBSTITUTION_SCORES
from tests.support.sequences import canonical, kmer_set, rc, translate, windows

BLOSUM = {
    (chr(a), chr(b)): int(SUBSTITUTION_SCORES[RESIDUE_CODES[a], RESIDUE_CODES[b]])
    for a in range(42, 91)
    for b in range(42, 91)
}


def group_by_keys(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def select_keys(row, *keys):
    return {key: row[key] for key in keys}


def n50(lengths):
    return max(
        n for n in lengths if 2 * sum(m for m in lengths if m >= n) >= sum(lengths)
    )


def connected_components(nodes, get_neighbors):
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += get_neighbors(node)
    return component_ids


def find_genes(seq):
    """Return a sorted list of (start, end, strand, protein) tuples, one per gene."""
    genes = []
    for strand, bases in (("+", seq.upper()), ("-", rc(seq.upper()))):
        for frame in range(3):
            for match in re.finditer(r"M[^*]*\*", translate(bases[frame:])):
                start = frame + 3 * match.start()
                end = frame + 3 * match.end()
                if strand == "-":
                    start, end = len(seq) - end, len(seq) - start
                if end - start >= 90:
                    genes.append((start + 1, end, strand, match[0][:-1]))
    return sorted(genes)


def gene_peptides(sequences):
    segments = (
        segment
        for seq in sequences
        for *_, protein in find_genes(seq)
        for segment in protein.split("X")
    )
    return {
        segment[i : i + 11] for segment in segments for i in range(len(segment) - 10)
    }


def estimate_identity(kmers_a, kmers_b):
    shared = len(kmers_a & kmers_b)
    return shared and 100 * (
        1 + math.log(2 * shared / (len(kmers_a) + len(kmers_b))) / 21
    )


def dereplicate(genomes):
    """Greedily cluster (sample, bin, quality, sequences) genomes at 95% identity, highest quality first."""
    representatives, rows = {}, []
    for sample, bin_id, quality, seqs in sorted(genomes, key=lambda g: (-g[2], g[:2])):
        kmers = kmer_set(seqs, 21)
        identities = {
            rep_key: estimate_identity(kmers, rep_kmers)
            for rep_key, rep_kmers in representatives.items()
        }
        rep_key = max(identities, key=identities.get, default=None)
        if identities.get(rep_key, 0) < 95:
            rep_key = (sample, bin_id)
            representatives[rep_key], identities[rep_key] = kmers, 100.0
        rows.append((sample, bin_id, quality, *rep_key, identities[rep_key]))
    clusters = group_by_keys(rows, 3, 4)
    return [
        (*row, len(clusters[row[3:5]]), len(group_by_keys(clusters[row[3:5]], 0)))
        for row in rows
    ]


def build_site_index(sequences, max_occurrences=math.inf):
    """Map each 21-mer to its sites, excluding those with more than ``max_occurrences`` across both strands."""
    sites = defaultdict(list)
    for name, seq in sequences.items():
        for offset, kmer in windows(seq, 21):
            sites[kmer].append((name, offset))
    return {
        k: v
        for k, v in sites.items()
        if len(v) + len(sites.get(rc(k), ())) <= max_occurrences
    }


def placements(read, index):
    """Count the read's seed hits for each (target, position, strand)."""
    return Counter(
        (name, site - offset + 1, strand)
        for strand, bases in (("+", read), ("-", rc(read)))
        for offset, kmer in windows(bases, 21)
        for name, site in index.get(kmer, ())
    )


def find_best_placement(read, index):
    """Return the best (target, position, strand, seed count), or None if no placement has at least two seeds."""
    seed_counts = placements(read, index)
    best = min(
        seed_counts,
        key=lambda placement: (-seed_counts[placement], placement),
        default=None,
    )
    return (*best, seed_counts[best]) if best and seed_counts[best] >= 2 else None


def count_allele_ties(pairs, alleles):
    """Count read pairs by sample and set of top-scoring candidate alleles."""
    index = build_site_index(alleles)
    tie_counts = Counter()
    for pair in pairs:
        scores = Counter()
        for read in (pair["seq1"], pair["seq2"]):
            sorted_placements = sorted(
                placements(read, index).items(), key=lambda item: item[1]
            )
            scores.update(
                {name: seeds for (name, *_), seeds in sorted_placements if seeds >= 2}
            )
        if best := max(scores.values(), default=0):
            tie_counts[
                pair["sample_name"],
                frozenset(name for name in scores if scores[name] == best),
            ] += 1
    return tie_counts


def unitigs(reads, k=31, min_count=2):
    """Map each unitig's canonical sequence to its mean k-mer count."""
    counts = Counter(canonical(kmer) for read in reads for _, kmer in windows(read, k))
    solid_kmers = {kmer for kmer, n in counts.items() if n >= min_count}

    def get_successors(node):
        return [
            node[1:] + base
            for base in "ACGT"
            if canonical(node[1:] + base) in solid_kmers
        ]

    def extend(path, visited):
        while (
            len(successors := get_successors(path[-1])) == 1
            and len(get_successors(rc(successors[0]))) == 1
        ):
            if canonical(successors[0]) in visited:
                break
            visited.add(canonical(successors[0]))
            path.append(successors[0])
        return path

    coverage, visited = {}, set()
    for start in sorted(solid_kmers):
        if start not in visited:
            visited.add(start)
            forward_path = extend([start], visited)
            path = extend([rc(node) for node in reversed(forward_path)], visited)
            seq = path[0] + "".join(node[-1] for node in path[1:])
            coverage[canonical(seq)] = sum(
                counts[canonical(node)] for node in path
            ) / len(path)
    return coverage


def find_best_segment(query, target, diagonal):
    """Return the negated score, 1-based starts and length of the best gapless segment on a diagonal."""
    best, score, start = (math.inf,), -1, 0
    for i in range(max(0, -diagonal), min(len(query), len(target) - diagonal)):
        if score < 0:
            score, start = 0, i
        score += BLOSUM[query[i], target[i + diagonal]]
        if -score < best[0]:
            best = (-score, start + 1, start + diagonal + 1, i - start + 1)
    return best


def search(genes, database):
    seeds = defaultdict(list)
    for name, seq in database.items():
        for i in range(len(seq) - 4):
            if "X" not in seq[i : i + 5]:
                seeds[seq[i : i + 5]].append((name, i))
    total_residues = sum(map(len, database.values()))
    for gene in genes:
        query, diagonals_by_target, hits = gene["protein"], defaultdict(set), []
        for i in range(len(query) - 4):
            for name, site in seeds.get(query[i : i + 5], ()):
                diagonals_by_target[name].add(site - i)
        for name, diagonals in diagonals_by_target.items():
            neg_score, qstart, tstart, length = min(
                find_best_segment(query, database[name], d) for d in diagonals
            )
            bitscore = (0.3176 * -neg_score - math.log(0.134)) / math.log(2)
            evalue = len(query) * total_residues * 2**-bitscore
            if evalue <= 0.001:
                pairs = zip(query[qstart - 1 :][:length], database[name][tstart - 1 :])
                hit_fields = {
                    "target_id": name,
                    "score": -neg_score,
                    "pident": 100 * sum(a == b for a, b in pairs) / length,
                    "aln_length": length,
                    "qstart": qstart,
                    "tstart": tstart,
                    "evalue": evalue if evalue >= 1e-300 else 0.0,
                    "bitscore": bitscore,
                }
                hits.append((neg_score, name, hit_fields))
        for rank, (_, _, hit_fields) in enumerate(sorted(hits)[:15], start=1):
            key = {"sample_name": gene["sample_name"], "query_id": gene["gene_id"]}
            yield key | {"hit_order": rank} | hit_fields
