"""Size thresholds for choosing between equivalent execution strategies.

They never affect results. Each can be set on the session as ``spark.strandloom.<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    name: str
    default: int

    @property
    def setting(self) -> str:
        return f"spark.strandloom.{self.name}"

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Bytes of string data that add one narrow row to a row's weight.
NARROW_ROW_BYTES = 32
# Maximum broadcast size in narrow rows; a larger join side is shuffled.
BROADCAST_ROWS = Limit("broadcastRows", 4_000_000)
# Maximum rows per group in a single task; a larger group is split.
TASK_ROWS = Limit("taskRows", 500_000)
# Maximum bases whose k-mers a single task may sort in memory.
TASK_BASES = Limit("taskBases", 8_000_000)
# Maximum vectors on each side of an in-memory distance matrix.
BLOCK_VECTORS = Limit("blockVectors", 2_048)
# Maximum rows per join key that a row from the other side is matched against in one task.
BLOCK_ROWS = Limit("blockRows", 128)
# Size of the Bloom filter that tasks use to drop k-mers that are absent from an index.
SIEVE_BYTES = Limit("sieveBytes", 512 * 2**20)


def row_weight_sql(df: DataFrame) -> str:
    """Build SQL for a flat DataFrame's weight in narrow rows, which bounds both its bytes and row count."""
    lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        f"sum(1 + ({' + '.join(lengths)}) DIV {NARROW_ROW_BYTES})"
        if lengths
        else "count(*)"
    )


def apply_join_hint(index: DataFrame, num_rows: int) -> DataFrame:
    """Hint a broadcast join, or a sort-merge join if ``num_rows`` exceeds the broadcast limit.

    Always set an explicit hint: Spark cannot estimate how much a k-mer generator expands
    the other join side, and might otherwise broadcast that side.
    """
    return index.hint("broadcast" if num_rows <= BROADCAST_ROWS.of(index) else "merge")
