"""Index the sites and occurrence counts of all k-mers in the reference databases."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_uppercase, digits

from pyspark.sql import DataFrame

from strandloom.functions.alphabets import AMINO_ACIDS, RESIDUE_LETTERS
from strandloom.functions.dna import decode_kmer
from strandloom.functions.kmers import explode_kmer_sites, tile_sequences
from strandloom.functions.sql import exprs
from strandloom.runtime.limits import BROADCAST_ROWS, apply_join_hint
from strandloom.runtime.parallel import ensure_parallelism
from strandloom.runtime.scratch import materialize, materialize_with_weight
from strandloom.sources.stored_index import MAX_OCCURRENCES, StoredIndex
from strandloom.sources.study import filter_by_database

HOST_DATABASES = ("human", "host")
DNA_DATABASES = (*HOST_DATABASES, "genome", "arg_dna")
SEARCHED_DATABASES = ("arg_protein", "marker")
DNA_K = 21
PEPTIDE_K = 11
# Peptide length and packing alphabet for each protein database.
_PEPTIDES = {
    "taxon_protein": (PEPTIDE_K, AMINO_ACIDS),
    **dict.fromkeys(SEARCHED_DATABASES, (5, RESIDUE_LETTERS)),
}
DATABASES = (*DNA_DATABASES, *_PEPTIDES)

_KMER_KEY = ["db_name", "packed"]


def extract_dna_sites(references: DataFrame, k: int = DNA_K) -> DataFrame:
    """Return ``db_name``, ``ref_id``, packed ``kmer``, 0-based ``offset`` and ``forward`` for every k-mer site."""
    tiles = ensure_parallelism(
        tile_sequences(references.select("db_name", "ref_id", "seq"), k)
    )
    return explode_kmer_sites(tiles, k).selectExpr(
        "db_name", "ref_id", "kmer", "tile_start + offset AS offset", "forward"
    )


def load_stored_sites(index: StoredIndex) -> DataFrame:
    """Load sites from an index in the format of :func:`extract_dna_sites`, bucketed by ``kmer``.

    A k-mer is masked if any of its sites is ``masked``.
    """
    return index.table("sites").selectExpr(
        "db_name",
        "ref_id",
        "packed AS kmer",
        "position - 1 AS offset",
        "strand = '+' AS forward",
        "masked",
    )


def _extract_protein_sites(proteins: DataFrame, k: int, alphabet: str) -> DataFrame:
    """Extract peptide sites. A peptide with a residue outside ``alphabet`` is packed as a negative hash."""
    radix_digits = (digits + ascii_uppercase)[: len(alphabet)]
    packed = f"bigint(conv(translate(kmer, '{alphabet}', '{radix_digits}'), {len(alphabet)}, 10))"
    return (
        ensure_parallelism(proteins.filter(f"length(seq) >= {k}"))
        .selectExpr("db_name", "ref_id", "upper(seq) AS seq")
        .selectExpr("*", f"explode(sequence(1L, length(seq) - {k - 1})) AS position")
        .selectExpr("*", f"substr(seq, position, {k}) AS kmer")
        .filter("NOT contains(kmer, 'X')")
        .selectExpr(
            "db_name",
            "kmer",
            "ref_id",
            "position",
            "'+'",
            f"if(btrim(kmer, '{alphabet}') = '', {packed}, xxhash64(kmer) | shiftleft(1L, 63))",
        )
    )


def _compute_deltas(
    sites: DataFrame, total_length: int, index: StoredIndex, db_name: str
) -> DataFrame:
    """Count existing (``earlier``) and new (``added``) sites for the k-mers of one database that have both."""
    existing = filter_by_database(index.table("sites"), db_name)
    new = filter_by_database(sites, db_name).select(_KMER_KEY)
    if total_length <= BROADCAST_ROWS.of(sites):
        existing = existing.join(
            apply_join_hint(new, total_length), "packed", "left_semi"
        )
    existing_counts = existing.groupBy("packed").agg(
        *exprs("max(occurrences) AS earlier")
    )
    matched = new.join(
        apply_join_hint(*materialize_with_weight(existing_counts)), "packed"
    )
    return matched.groupBy(*_KMER_KEY, "earlier").agg(*exprs("count(*) AS added"))


def build_site_tables(
    new_refs: DataFrame,
    index: StoredIndex,
    length_by_db: Mapping[str, int],
    num_partitions: int,
) -> dict[str, DataFrame]:
    """Build the ``sites`` and ``deltas`` tables for ``new_refs``, given their total sequence length per database.

    Each site has a k-mer, ``ref_id``, 1-based ``position`` and ``strand``. ``occurrences`` is the k-mer's
    cumulative count in its database through this segment. Sites are shuffled once, by ``packed`` into
    ``num_partitions`` partitions, and are counted and decoded only after the shuffle. A delta records the
    sites ``added`` to a k-mer that has ``earlier`` ones, which avoids rewriting existing segments.
    """
    dna_sites = extract_dna_sites(
        filter_by_database(new_refs, *DNA_DATABASES)
    ).selectExpr(
        "db_name",
        "string(NULL) AS kmer",
        "ref_id",
        "offset + 1 AS position",
        "if(forward, '+', '-') AS strand",
        "kmer AS packed",
    )
    protein_sites = (
        _extract_protein_sites(filter_by_database(new_refs, db), *_PEPTIDES[db])
        for db in length_by_db
        if db in _PEPTIDES
    )
    sites = reduce(DataFrame.union, protein_sites, dna_sites)
    tables = {}
    weighted_sites = sites.selectExpr(
        "db_name", "kmer", "ref_id", "1L AS weight", "strand", "position", "packed"
    )
    if index.segments:
        deltas = (
            _compute_deltas(sites, length, index, db)
            for db, length in length_by_db.items()
        )
        tables["deltas"] = materialize(reduce(DataFrame.union, deltas))
        existing_counts = tables["deltas"].selectExpr(*_KMER_KEY, "earlier AS weight")
        weighted_sites = weighted_sites.unionByName(
            existing_counts, allowMissingColumns=True
        )
    tables["sites"] = (
        weighted_sites.repartition(num_partitions, "packed")
        .selectExpr(
            "*", "sum(weight) OVER (PARTITION BY packed, db_name) AS occurrences"
        )
        .filter("position IS NOT NULL")
        .withColumn("kmer", *exprs(f"coalesce(kmer, {decode_kmer('packed', DNA_K)})"))
        .selectExpr(
            *sites.columns, "occurrences", f"occurrences > {MAX_OCCURRENCES} AS masked"
        )
    )
    return tables


def compute_index_profile(sites: DataFrame) -> DataFrame:
    """Return the number of distinct k-mers and the smallest k-mer per database and occurrence count.

    Packed DNA sorts in the same order as its string form, and a numeric ``min`` avoids the sort that a
    string ``min`` requires.
    """
    min_kmer_specs = (DNA_DATABASES, decode_kmer("min(packed)", DNA_K)), (
        _PEPTIDES,
        "min(kmer)",
    )
    dna_profile, protein_profile = (
        filter_by_database(sites, *db_names)
        .groupBy("db_name", "occurrences", "masked")
        .agg(*exprs("count(*) AS sites", f"{min_kmer} AS first_kmer"))
        for db_names, min_kmer in min_kmer_specs
    )
    return dna_profile.union(protein_profile).selectExpr(
        "db_name",
        "occurrences",
        "sites DIV occurrences AS kmers",
        "first_kmer",
        "masked",
    )
