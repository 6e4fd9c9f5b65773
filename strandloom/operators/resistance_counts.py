"""Count resistance calls per contig, by drug class or by gene name.

The ontology has thousands of names, but a contig carries only a few. Counts are therefore stored as a
sparse *profile*: one row per contig with its number of calls (``args``) and a map of its non-zero
``counts``. Zeros are filled in only when a result is returned or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs, split_distinct_items, string_array
from strandloom.schemas import CONTIG

# Each term becomes a column in an output file, so larger vocabularies are rejected.
MAX_TERMS = 100_000
TAXON_COLUMNS = ["contig_len", "taxon_level", "classification"]

_TERMS = {
    "drug_class": split_distinct_items("classes"),
    "antibiotic": split_distinct_items("antibiotics"),
    "gene": "array_compact(array(aro_name))",
}


def build_ontology_vocabulary(ontology: DataFrame) -> DataFrame:
    """Return the distinct drug classes, antibiotics and gene names, with their sort order and gene counts."""
    map_args = ", ".join(f"'{kind}', {terms}" for kind, terms in _TERMS.items())
    return (
        ontology.selectExpr(f"explode(map({map_args})) AS (term_kind, terms)")
        .selectExpr("term_kind", "explode(terms) AS term")
        .groupBy("term_kind", "term")
        .agg(*exprs("count(*) AS genes"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY term_kind ORDER BY term) AS term_order",
        )
    )


def sorted_terms(rows: DataFrame, terms: str) -> list[str]:
    """Collect the distinct elements of the array expression ``terms``, sorted in matrix column order."""
    distinct_terms = rows.selectExpr(f"explode({terms}) AS term").distinct()
    vocabulary = [
        row.term for row in distinct_terms.orderBy("term").take(MAX_TERMS + 1)
    ]
    if len(vocabulary) > MAX_TERMS:
        raise ValueError(
            f"more than {MAX_TERMS} terms cannot be the columns of a matrix"
        )
    return vocabulary


def list_possible_terms(ontology: DataFrame, term_kind: str) -> list[str]:
    """List all ontology terms of one kind, including those with no hits, in column order."""
    return sorted_terms(ontology, _TERMS[term_kind])


def list_present_terms(profiles: DataFrame) -> list[str]:
    """List the terms present in at least one profile, in column order."""
    return sorted_terms(profiles, "map_keys(counts)")


def explode_drug_classes(calls: DataFrame) -> DataFrame:
    """Explode each call into one row per drug class. Calls without a class are dropped."""
    return calls.selectExpr("*", f"explode({_TERMS['drug_class']}) AS drug_class")


def contig_profiles(calls: DataFrame, term_kind: str) -> DataFrame:
    """Build profiles by ``drug_class``, ``antibiotic`` or ``gene``. ``args`` includes calls without a term."""
    entries = "collect_list(if(term IS NULL, NULL, struct(term, calls)))"
    return (
        calls.selectExpr(
            *CONTIG, f"posexplode_outer({_TERMS[term_kind]}) AS (place, term)"
        )
        .groupBy(*CONTIG, "term")
        .agg(
            *exprs(
                "count(*) AS calls",
                "count_if(coalesce(place, 0) = 0) AS first_mentions",
            )
        )
        .groupBy(*CONTIG)
        .agg(
            *exprs(
                "sum(first_mentions) AS args", f"map_from_entries({entries}) AS counts"
            )
        )
    )


def join_contig_taxa(
    profiles: DataFrame, contig_taxa: DataFrame, keep_unclassified: bool = False
) -> DataFrame:
    """Join profiles with their contig's organism and length to form the rows of the project matrices."""
    return profiles.join(contig_taxa, CONTIG, "left" if keep_unclassified else "inner")


def build_class_cells(profiles: DataFrame, classes: list[str]) -> DataFrame:
    """Return one row per profile and listed ``drug_class``, filling missing ``class_args`` with 0."""
    return profiles.selectExpr(
        "*", f"explode({string_array(classes)}) AS drug_class"
    ).selectExpr("* EXCEPT (counts)", "coalesce(counts[drug_class], 0) AS class_args")


def drop_absent_classes(cells: DataFrame) -> DataFrame:
    """Drop the cells of classes whose count is zero for every contig of every sample."""
    present_classes = cells.filter("class_args > 0").select("drug_class").distinct()
    return cells.join(present_classes, "drug_class", "left_semi")


def build_nonzero_class_cells(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and ``drug_class`` with a non-zero count."""
    return profiles.selectExpr(
        "* EXCEPT (counts)", "explode(counts) AS (drug_class, class_args)"
    )


def build_gene_cells(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and ``aro_name`` present in it. Calls with unknown ids have a null name."""
    unknown_count = "args - aggregate(map_values(counts), 0L, (total, n) -> total + n)"
    entries = f"array_append(map_entries(counts), struct(CAST(NULL AS string) AS key, {unknown_count} AS value))"
    cells = profiles.selectExpr(
        "* EXCEPT (counts)", f"inline({entries}) AS (aro_name, copies)"
    )
    return cells.filter("copies > 0")


def compute_class_totals(profiles: DataFrame, classes: list[str]) -> DataFrame:
    """Count the calls, and the contigs carrying them, per sample and listed drug class."""
    return (
        build_class_cells(profiles, classes)
        .groupBy("sample_name", "drug_class")
        .agg(
            *exprs(
                "count_if(class_args > 0) AS contigs", "sum(class_args) AS class_args"
            )
        )
    )
