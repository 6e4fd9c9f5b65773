"""Taxonomy traversal and rollups of classifier calls.

``taxon_paths`` precomputes each taxon's array of ancestors. The other operators evaluate expressions on
that array and join it to calls that are already aggregated per taxon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions.identifiers import parse_header_length
from strandloom.functions.sql import exprs, quoted_list
from strandloom.operators.ordering import first_row_per_group
from strandloom.runtime.scratch import drop_scratch_tables, materialize_with_count
from strandloom.schemas import CONTIG

RANKS = ("phylum", "class", "order", "family", "genus", "species")
CLASSIFIED = "call_status != 'U'"
CALL_KEY = ["sample_name", "seq_kind", "seq_id"]
SCIENTIFIC_NAME = (
    "get(filter(taxon_names, n -> n.name_class = 'scientific name'), 0).name_text"
)
IS_VIRAL = "exists(path, taxon -> taxon.name <=> 'Viruses')"

# Each pass joins the previous pass's table this many times, so path lengths grow to 5, 25, 125.
_HOPS_PER_PASS = 4


def nearest_taxon_sql(rank_expr: str) -> str:
    """Return SQL for the nearest taxon in ``path`` whose rank equals ``rank_expr``, or null if none does."""
    return f"get(filter(path, taxon -> taxon.rank = {rank_expr}), 0)"


def taxon_paths(taxonomy: DataFrame) -> DataFrame:
    """Materialize each ``taxid`` with its ``path``: the taxon followed by its ancestors, nearest first.

    Each element has ``taxid``, ``rank`` and the scientific ``name``. A path ends at the root, at a
    missing parent, or when a cycle is detected.
    """
    paths = taxonomy.selectExpr(
        "taxid",
        f"array(struct(taxid, taxon_rank AS rank, {SCIENTIFIC_NAME} AS name)) AS path",
        "nullif(parent_taxid, taxid) AS above",
    )
    incomplete = True
    while incomplete:
        previous_paths = paths
        ancestor_paths = paths.selectExpr(
            "taxid AS above", "path AS upper_path", "above AS further"
        )
        for _ in range(_HOPS_PER_PASS):
            paths = paths.join(ancestor_paths, "above", "left").selectExpr(
                "taxid",
                "concat(path, coalesce(upper_path, array())) AS path",
                "further AS above",
            )
        acyclic_paths = paths.selectExpr(
            "taxid",
            "slice(path, 1, size(array_distinct(path.taxid))) AS path",
            "if(array_contains(path.taxid, above), NULL, above) AS above",
        )
        paths, incomplete = materialize_with_count(acyclic_paths, "count(above)")
        drop_scratch_tables(previous_paths)
    return paths.drop("above")


def explode_taxon_lineage(paths: DataFrame) -> DataFrame:
    """Return one row per taxon and ancestor, including the taxon itself at ``distance`` 0."""
    return paths.selectExpr(
        "taxid", "posexplode(path) AS (distance, ancestor)"
    ).selectExpr(
        "taxid",
        "ancestor.taxid AS ancestor_taxid",
        "distance",
        "ancestor.rank AS ancestor_rank",
        "ancestor.name AS ancestor_name",
    )


def select_classified_calls(calls: DataFrame) -> DataFrame:
    """Return the deduplicated calls that were assigned a taxon."""
    return calls.filter(CLASSIFIED).select(*CALL_KEY, "taxid").distinct()


def compute_taxon_abundance(
    calls: DataFrame, paths: DataFrame, ranks: Sequence[str] = RANKS
) -> DataFrame:
    """Count calls per sample, sequence kind and taxon at each rank.

    Each call rolls up to its nearest ancestor at that rank, in a row with ``row_kind`` ``taxon``. Other
    calls go to ``unclassified``, ``viral`` and ``unassigned`` rows, so every rank sums to the total.
    """
    row_kind_expr = f"""CASE
        WHEN NOT classified THEN 'unclassified'
        WHEN {IS_VIRAL} THEN 'viral'
        WHEN at_rank IS NOT NULL THEN 'taxon'
        ELSE 'unassigned' END"""
    group_keys = ["sample_name", "seq_kind", "taxon_rank"]
    total_expr = f"sum(calls) OVER (PARTITION BY {', '.join(group_keys)})"
    return (
        calls.selectExpr(*CALL_KEY, f"{CLASSIFIED} AS classified", "taxid")
        .distinct()
        .groupBy("sample_name", "seq_kind", "classified", "taxid")
        .agg(*exprs("count(*) AS calls"))
        .join(paths, "taxid", "left")
        .selectExpr("*", f"explode(array({quoted_list(ranks)})) AS taxon_rank")
        .selectExpr(
            "*",
            f"{nearest_taxon_sql('taxon_rank')} AS at_rank",
            f"{row_kind_expr} AS row_kind",
        )
        .selectExpr(
            *group_keys,
            "row_kind",
            "if(row_kind = 'taxon', at_rank.taxid, NULL) AS taxid",
            "if(row_kind = 'taxon', at_rank.name, NULL) AS taxon_name",
            "calls",
        )
        .groupBy(*group_keys, "row_kind", "taxid", "taxon_name")
        .agg(*exprs("sum(calls) AS calls"))
        .selectExpr("*", f"100 * calls / {total_expr} AS pct_calls")
    )


def count_calls_by_lineage(calls: DataFrame, paths: DataFrame) -> DataFrame:
    """Count calls assigned directly to each known taxon, with its path ``names`` ordered from the root.

    ``lineage`` is the same path joined with semicolons.
    """
    lineage_names = paths.selectExpr(
        "taxid", "transform(reverse(path), t -> coalesce(t.name, '')) AS names"
    )
    return (
        select_classified_calls(calls)
        .groupBy("sample_name", "seq_kind", "taxid")
        .agg(*exprs("count(*) AS calls"))
        .join(lineage_names, "taxid")
        .selectExpr(
            "sample_name",
            "seq_kind",
            "taxid",
            "array_join(names, ';') AS lineage",
            "calls",
            "names",
        )
    )


def _select_contig_calls(calls: DataFrame) -> DataFrame:
    classified_calls = select_classified_calls(calls.filter("seq_kind = 'contig'"))
    return classified_calls.selectExpr("sample_name", "seq_id AS contig_id", "taxid")


def _with_lengths(contig_calls: DataFrame, contigs: DataFrame) -> DataFrame:
    lengths = contigs.selectExpr(
        *CONTIG, f"{parse_header_length('header_line')} AS contig_len"
    )
    return contig_calls.join(lengths, CONTIG, "left").select(
        *CONTIG, "contig_len", "taxon_level", "classification"
    )


def contig_taxa(
    calls: DataFrame, paths: DataFrame, contigs: DataFrame, roll_up: bool = False
) -> DataFrame:
    """Return contigs classified as a non-viral species or genus, with the length parsed from their header.

    Calls at any other rank are dropped, unless ``roll_up`` maps them to their species or genus ancestor.
    """
    species_or_genus = "filter(path, taxon -> taxon.rank IN ('species', 'genus'))"
    taxon_names = (
        paths.filter(f"NOT {IS_VIRAL}")
        .selectExpr(
            "taxid", f"get({species_or_genus if roll_up else 'path'}, 0) AS taxon"
        )
        .filter("taxon.rank IN ('species', 'genus')")
        .selectExpr(
            "taxid", "taxon.rank AS taxon_level", "taxon.name AS classification"
        )
    )
    return _with_lengths(
        _select_contig_calls(calls).join(taxon_names, "taxid"), contigs
    )


def contig_taxa_from_abundance(
    calls: DataFrame, abundance: DataFrame, contigs: DataFrame
) -> DataFrame:
    """Like :func:`contig_taxa`, but use each sample's species and genus abundance rows instead of a taxonomy."""
    sample_taxa = abundance.filter("taxon_rank IN ('species', 'genus')").selectExpr(
        "sample_name",
        "taxid",
        "taxon_rank AS taxon_level",
        "taxon_name AS classification",
    )
    taxon_names = first_row_per_group(
        sample_taxa, ["sample_name", "taxid"], "taxon_level = 'genus'"
    )
    return _with_lengths(
        _select_contig_calls(calls).join(taxon_names, ["sample_name", "taxid"]), contigs
    )


def assign_contig_organisms(
    calls: DataFrame, paths: DataFrame, ranks: Sequence[str]
) -> DataFrame:
    """Assign each classified contig its nearest ``taxon`` at the first of ``ranks`` found in its lineage."""
    candidate_exprs = ", ".join(nearest_taxon_sql(f"'{rank}'") for rank in ranks)
    taxa = paths.selectExpr("taxid", f"coalesce({candidate_exprs}) AS taxon").filter(
        "taxon IS NOT NULL"
    )
    return _select_contig_calls(calls).join(taxa, "taxid").select(*CONTIG, "taxon")
