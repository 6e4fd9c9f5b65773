"""Streaming jobs that process sequencer reads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.dna import count_low_quality_bases, count_letters
from strandloom.functions.sql import exprs
from strandloom.operators.reads import PASSED, evaluate_reads, pair_mates, valid_reads
from strandloom.runtime import files
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import (
    materialize,
    materialize_with_weight,
    scratch_scope,
)
from strandloom.schemas import PAIR, RAW_READS, READ
from strandloom.settings import DEFAULTS, ReadFilter
from strandloom.sinks.tables import write_parquet
from strandloom.streaming.job import StreamingJob


class ReadQcStream(StreamingJob):
    """Count reads, bases, Q30 bases and GC bases per sample and UTC day.

    The state store holds a deduplication key per read and one row of totals per sample and day.
    """

    schema = RAW_READS
    output_mode = "complete"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self._totals = self.table("daily_yield")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sum_columns = ("total_bases", "q30_bases", "gc_bases")
        return (
            valid_reads(stream_df)
            .selectExpr(
                *READ,
                "date_from_unix_date(int(floor(unix_seconds(written_at) / 86400))) AS run_day",
                "length(seq) AS total_bases",
                f"total_bases - {count_low_quality_bases('qual', 30)} AS q30_bases",
                f"{count_letters('seq', 'GCgc')} AS gc_bases",
            )
            .dropDuplicates(READ)
            .groupBy("sample_name", "run_day")
            .agg(
                *exprs(
                    "count(*) AS total_reads",
                    *(f"sum({name}) AS {name}" for name in sum_columns),
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class CleanReadsStream(StreamingJob):
    """Append each trimmed pair that passes the filters exactly once, when its second mate arrives.

    The state store holds only a deduplication key per read. Unmatched reads are buffered in a table and
    removed when their mate arrives, whether or not the pair passes. Mates in the same micro-batch are
    never buffered, so each batch scans only the backlog and none of the completed pairs.
    """

    schema = RAW_READS

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        read_filter: ReadFilter = DEFAULTS.reads,
    ):
        super().__init__(spark, inbox, folder)
        self._rules = read_filter
        self._waiting = self.table("waiting")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        null_if_failed = (
            f"if(verdict = {PASSED}, {name}, NULL) AS {name}"
            for name in ("seq", "qual")
        )
        evaluated_reads = evaluate_reads(
            stream_df.filter("mate IN (1, 2)"), self._rules
        )
        return evaluated_reads.selectExpr(*READ, *null_if_failed).dropDuplicates(READ)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            singleton_keys, weight = materialize_with_weight(
                batch_df.groupBy(PAIR).count().filter("count = 1").select(PAIR)
            )
            backlog = self.waiting() if self._waiting.exists() else batch_df.limit(0)
            matched_mates = materialize(
                backlog.join(apply_join_hint(singleton_keys, weight), PAIR, "left_semi")
            )
            pairs = pair_mates(batch_df.unionByName(matched_mates)).filter(
                "seq1 IS NOT NULL AND seq2 IS NOT NULL"
            )
            # Write pairs before updating the backlog so a retried batch can still find its mates.
            output_path = f"{self.folder}/pairs/batch={batch_id}"
            files.write_once(
                self.spark, output_path, lambda path: write_parquet(pairs, path, by=())
            )
            singleton_reads = batch_df.join(
                apply_join_hint(singleton_keys, weight), PAIR, "left_semi"
            )
            unmatched = singleton_reads.join(
                apply_join_hint(matched_mates.select(PAIR), weight), PAIR, "left_anti"
            )
            self._waiting.upsert(unmatched, singleton_keys, batch_id)

    def waiting(self) -> DataFrame:
        """Return reads whose mate has not arrived. ``seq`` and ``qual`` are null if a read failed the filters."""
        return self._waiting.read()

    def result(self) -> DataFrame:
        pairs = self.spark.read.parquet(f"{self.folder}/pairs")
        return pairs.select(*PAIR, "seq1", "qual1", "seq2", "qual2")
