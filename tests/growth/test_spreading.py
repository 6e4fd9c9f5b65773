"""Tests that sequences are repartitioned only when their input files give too little parallelism."""

from strandloom.runtime.parallel import ensure_parallelism
from tests.growth.support import get_executed_plan


def test_skips_shuffle_with_one_large_file_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "contigs")
    df = spark.range(0, 3_000 * num_cores, 1, num_cores).selectExpr(
        "concat(id, repeat('ACGT', 500)) AS seq"
    )
    df.write.parquet(path, compression="none")
    parquet_df = spark.read.parquet(path)
    assert "Exchange" not in get_executed_plan(ensure_parallelism(parquet_df))
    assert "Exchange" in get_executed_plan(
        ensure_parallelism(spark.read.parquet(parquet_df.inputFiles()[0]))
    )
