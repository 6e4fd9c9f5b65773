"""Readers for study metadata: the sample sheet, reference databases, ontology and taxonomy."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.sql import exprs, quoted
from strandloom.schemas import ONTOLOGY_MEMBERS
from strandloom.sources.sequences import scan_fasta
from strandloom.sources.text import Paths, scan_text, cast_fields_sql


def scan_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV sample sheet with the header ``sample_name,fq1,fq2``, preserving values as written."""
    sample_sheet = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return sample_sheet.toDF(*(name.strip() for name in sample_sheet.columns)).select(
        "sample_name", "fq1", "fq2"
    )


def scan_references(
    spark: SparkSession, fasta_by_database: Mapping[str, Paths], annotations_path: str
) -> DataFrame:
    """Build the ``ref_seqs`` table from one FASTA source per database and an annotations TSV.

    The TSV has a header with ``ref_id`` and any of ``taxid``, ``aro_id``, ``marker_set`` and
    ``ani_radius``, and at most one row per sequence. Sequences from the same draft genome share a
    value in the optional ``genome_id`` column, which replaces their ``ref_id``.
    """
    databases = (
        scan_fasta(spark, paths, keys=()).selectExpr(
            "seq_id AS ref_id", f"{quoted(name)} AS db_name", "seq"
        )
        for name, paths in fasta_by_database.items()
    )
    metadata = spark.read.csv(annotations_path, sep="\t", header=True)
    dtypes = {
        "taxid": "bigint",
        "aro_id": "string",
        "marker_set": "string",
        "ani_radius": "double",
    }
    dtypes["genome_id"] = "string"
    cast_exprs = (
        f"{dtype}({name if name in metadata.columns else 'NULL'}) AS {name}"
        for name, dtype in dtypes.items()
    )
    annotated = reduce(DataFrame.union, databases).join(
        metadata.selectExpr("ref_id", *cast_exprs), "ref_id", "left"
    )
    return annotated.selectExpr(
        "coalesce(genome_id, ref_id) AS ref_id", "* EXCEPT (ref_id, genome_id)"
    )


def scan_ontology(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object keyed by ontology ID into one row per resistance gene."""
    struct_fields = ", ".join(f"{field}: string" for field in ONTOLOGY_MEMBERS.values())
    entries_expr = f"from_json(value, 'map<string, struct<{struct_fields}>>', map('mode', 'FAILFAST'))"
    column_exprs = (
        f"entry.{field} AS {name}" for name, field in ONTOLOGY_MEMBERS.items()
    )
    return (
        scan_text(spark, path, wholetext=True)
        .selectExpr(f"explode({entries_expr}) AS (aro_id, entry)")
        .selectExpr("aro_id", *column_exprs)
    )


def _scan_dump(
    spark: SparkSession, paths: Paths, fields: Mapping[str, str]
) -> DataFrame:
    return (
        scan_text(spark, paths)
        .selectExpr(
            r"split(regexp_replace(value, r'\t\|\z', ''), r'\t\|\t') AS fields",
            "struct(file_path, split_start, monotonically_increasing_id() AS serial) AS place",
        )
        .selectExpr(*cast_fields_sql("fields", fields), "place")
        .filter("taxid IS NOT NULL")
    )


def scan_taxonomy(
    spark: SparkSession, node_paths: Paths, name_paths: Paths
) -> DataFrame:
    """Read the taxonomy from its node and name dumps, which use a tab-pipe-tab field delimiter."""
    node_fields = {"taxid": "bigint", "parent_taxid": "bigint", "taxon_rank": "string"}
    name_fields = {
        "taxid": "bigint",
        "name_text": "string",
        "unique_name": "string",
        "name_class": "string",
    }
    ordered_names_expr = (
        "sort_array(collect_list(struct(place, struct(name_text, name_class) AS name)))"
    )
    taxon_names = (
        _scan_dump(spark, name_paths, name_fields)
        .groupBy("taxid")
        .agg(*exprs(f"{ordered_names_expr}.name AS taxon_names"))
    )
    return (
        _scan_dump(spark, node_paths, node_fields)
        .join(taxon_names, "taxid", "left")
        .selectExpr(*node_fields, "coalesce(taxon_names, array()) AS taxon_names")
    )
