"""Streaming jobs that process the output of a running classifier or protein search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from strandloom.functions.sql import exprs
from strandloom.operators.ordering import top_n_per_group
from strandloom.operators.resistance_calls import MAX_HITS_EXAMINED, annotate_args
from strandloom.operators.taxonomy import CLASSIFIED, IS_VIRAL, nearest_taxon_sql
from strandloom.schemas import PROTEIN_HITS, QUERY, SAMPLE, TAXON_CALLS
from strandloom.settings import DEFAULTS
from strandloom.sources.study import filter_by_database
from strandloom.streaming.job import StreamingJob


class TopSpeciesStream(StreamingJob):
    """Track each sample's ``top_n`` non-viral species by read calls. ``paths`` comes from ``taxon_paths``.

    The state store holds a deduplication key per call and one count per sample and taxon.
    """

    schema = TAXON_CALLS
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        paths: DataFrame,
        top_n: int = 10,
    ):
        super().__init__(spark, inbox, folder)
        species = nearest_taxon_sql("'species'")
        self._species = paths.filter(f"NOT {IS_VIRAL}").selectExpr(
            "taxid", f"{species} AS species"
        )
        self._top = top_n
        self._ranking = self.table("top_species")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter("seq_kind = 'read'")
            .dropDuplicates(["sample_name", "seq_id"])
            .groupBy(*exprs("sample_name", f"if({CLASSIFIED}, taxid, NULL) AS taxid"))
            .agg(*exprs("count(*) AS calls"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            batch_df.join(self._species, "taxid", "left")
            .groupBy(
                *exprs(
                    "sample_name",
                    "species.taxid AS taxid",
                    "species.name AS taxon_name",
                )
            )
            .agg(*exprs("sum(calls) AS calls"))
            .selectExpr(
                "*",
                "100 * calls / sum(calls) OVER (PARTITION BY sample_name) AS pct_calls",
            )
            .filter("taxid IS NOT NULL")
        )
        order_by = "calls DESC, taxon_name NULLS LAST, taxid"
        self._ranking.replace(
            top_n_per_group(counts, SAMPLE, order_by, self._top, "species_rank"),
            batch_id,
        )

    def result(self) -> DataFrame:
        columns = [
            "sample_name",
            "species_rank",
            "taxid",
            "taxon_name",
            "calls",
            "pct_calls",
        ]
        return self._ranking.read().selectExpr(*columns)


class ResistanceCallsStream(StreamingJob):
    """Maintain resistance calls, which late-arriving hits can insert, update or delete.

    Only a gene's first ten hits affect its call, so the state store holds those and a deduplication key
    per line. Partial aggregation limits each task to ten hits per gene before the shuffle, regardless of
    skew. Each micro-batch reads the state of the genes with new lines and upserts their calls.
    """

    schema = PROTEIN_HITS
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        ontology: DataFrame,
        window: float = DEFAULTS.rescue_window,
    ):
        super().__init__(spark, inbox, folder)
        self._ontology = ontology
        self._window = window
        self._calls = self.table("calls")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hits = filter_by_database(stream_df, "arg_protein").drop("db_name")
        hit_struct = F.struct("line_no", *hits.drop(*QUERY, "line_no").columns)
        # Use Spark's bounded heap aggregate; collect_list would keep all of a gene's hits.
        first_hits = InternalFunction.collect_top_k(
            hit_struct, MAX_HITS_EXAMINED, reverse=True
        )
        return (
            hits.dropDuplicates([*QUERY, "line_no"])
            .groupBy(*QUERY)
            .agg(first_hits.alias("examined"))
            .selectExpr(*QUERY, "inline(examined)")
            .select(hits.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        calls = annotate_args(batch_df, self._ontology, self._window)
        self._calls.upsert(calls, batch_df.select(*QUERY).distinct(), batch_id)

    def result(self) -> DataFrame:
        return self._calls.read()
