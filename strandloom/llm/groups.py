"""Join group aggregates back to their rows, using salting to handle heavily skewed keys."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.sql import exprs
from strandloom.llm.corpus import shuffle_partitions, store_with_metric

_MIN_SPLIT_SIZE = 32
_ROWS_PER_PROBE = 32


class GroupTable:
    """A materialized ``table`` with one row per ``key`` and that key's row count in ``group_rows``."""

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.table, self.rows = store_with_metric(table, "sum(group_rows)")

    @classmethod
    def of(
        cls, df: DataFrame, key: str, *aggregates: str, having: str = "true"
    ) -> GroupTable:
        """Aggregate ``df`` by key. Map-side partial aggregation prevents hot keys in this step."""
        table = df.groupBy(key).agg(*exprs("count(*) AS group_rows", *aggregates))
        return cls(table.filter(having), key)

    def _pieces(self) -> str:
        rows_per_bucket = max(
            ceil(self.rows / shuffle_partitions(self.table)), _MIN_SPLIT_SIZE
        )
        return f"greatest(ceil(group_rows / {rows_per_bucket}), 1)"

    def salted(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add each row's salt (``piece``), hashed from ``spread_by``, and its group's bucket count (``pieces``).

        A group is split if it has more rows than an average partition. Only these skewed keys are
        broadcast, and there are fewer of them than partitions.
        """
        skewed_keys = self.table.selectExpr(
            self.key, f"{self._pieces()} AS cut_into"
        ).filter("cut_into > 1")
        return df.join(F.broadcast(skewed_keys), self.key, "left").selectExpr(
            *df.columns,
            "coalesce(cut_into, 1) AS pieces",
            f"pmod(xxhash64({spread_by}), pieces) AS piece",
        )

    def join(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Inner-join ``df`` with the group table on key and salt, so each salt bucket is joined independently."""
        replicated = self.table.selectExpr(
            "*", f"explode(sequence(0, {self._pieces()} - 1)) AS piece"
        )
        return (
            self.salted(df, spread_by)
            .drop("pieces")
            .join(replicated, [self.key, "piece"])
            .drop("piece")
        )


def find_duplicate_key_rows(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return exactly the rows with duplicate keys, with an approximate count in ``group_rows``, in one shuffle.

    The keys to salt are chosen from a sample. Sampling cannot affect which rows are returned, since a key
    is only salted if it has duplicates in the sample.
    """
    sampled = df.filter(f"pmod(xxhash64({spread_by}, 'probe'), {_ROWS_PER_PROBE}) = 0")
    dup_counts = sampled.groupBy(key).count().filter("count > 1")
    estimated_groups = GroupTable(
        dup_counts.selectExpr(key, f"count * {_ROWS_PER_PROBE} AS group_rows"), key
    )
    salted = estimated_groups.salted(df, spread_by)
    group_size_expr = (
        f"pieces * count(*) OVER (PARTITION BY {key}, piece) AS group_rows"
    )
    return salted.selectExpr(*df.columns, group_size_expr).filter("group_rows > 1")
