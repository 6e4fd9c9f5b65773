"""Test that streaming results match batch results despite out-of-order rows, duplicates and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strandloom.operators.resistance_calls import MAX_HITS_EXAMINED
from strandloom.operators.taxonomy import taxon_paths
from strandloom.streaming.calls import ResistanceCallsStream
from strandloom.streaming.reads import CleanReadsStream
from tests.support.compare import assert_same_rows


@pytest.fixture
def replay(spark, small_dir, tmp_path):
    """Stream a table in shuffled chunks. The first run fails after writing a batch, which is replayed on restart."""

    def run(table_name, make_job):
        table = pq.read_table(f"{small_dir}/{table_name}.parquet")
        row_order = random.Random(1).sample(range(table.num_rows), table.num_rows)
        (tmp_path / "inbox").mkdir()
        new_job = partial(
            make_job, spark, str(tmp_path / "inbox"), str(tmp_path / "job")
        )

        pq.write_table(table.take(row_order[::3]), tmp_path / "inbox" / "0.parquet")
        failing_job = new_job()
        original_store = failing_job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise InterruptedError

        failing_job.store = store_then_fail
        with pytest.raises(StreamingQueryException):
            failing_job.start().awaitTermination()

        for part in (1, 2):
            pq.write_table(
                table.take(row_order[part::3] + row_order[:20]),
                tmp_path / "inbox" / f"{part}.parquet",
            )
        job = new_job()
        job.start(files_per_batch=1).awaitTermination()
        return job.result()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source folder and process them with a new job that reuses the same checkpoint."""

    def run(make_job, rows):
        job = make_job(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
        spark.createDataFrame(rows, job.schema).write.mode("append").parquet(job.inbox)
        job.start().awaitTermination()
        return job

    return run


def read_state_store(job):
    return job.spark.read.format("statestore").load(f"{job.folder}/checkpoint")


def test_sequences_are_buffered_only_until_mate_arrives(deliver):
    # Synthetic reads: one passes filtering, the other is below the minimum length.
    valid = ("ACGTTGCA" * 5, "I" * 40)
    too_short = ("ACGT", "IIII")

    def make_reads(*read_specs):
        return [
            ("s", read_id, mate, *seq_qual, None)
            for read_id, mate, seq_qual in read_specs
        ]

    first_batch = make_reads(
        ("both", 1, valid),
        ("both", 2, valid),
        ("late", 2, valid),
        ("a", 1, valid),
        ("b", 1, too_short),
    )
    job = deliver(CleanReadsStream, first_batch + make_reads(("late", 3, valid)))
    expected_unpaired = [
        ("s", "late", 2, *valid),
        ("s", "a", 1, *valid),
        ("s", "b", 1, None, None),
    ]
    assert_same_rows(job.waiting(), expected_unpaired)

    second_batch = make_reads(
        ("late", 1, valid), ("a", 2, too_short), ("b", 2, valid), ("orphan", 1, valid)
    )
    job = deliver(CleanReadsStream, first_batch + second_batch)
    assert_same_rows(job.waiting(), [("s", "orphan", 1, *valid)])
    assert_same_rows(
        job.result(), [("s", read_id, *valid, *valid) for read_id in ("both", "late")]
    )
    assert "seq" not in read_state_store(job).schema.simpleString()


def test_state_is_bounded_to_top_hits_per_gene(deliver, study):
    def make_hits(target_id, line_numbers):
        # Synthetic hits for a single gene, all with identical scores.
        alignment_stats = (99.0, 100, 1, 0, 1, 100, 1, 100, 1e-30, 200.0)
        return [
            ("s", "arg_protein", line_no, "k141_1_1", target_id, *alignment_stats)
            for line_no in line_numbers
        ]

    make_job = partial(ResistanceCallsStream, ontology=study.ontology)
    non_card_hits = make_hits(
        "other", [*range(1, MAX_HITS_EXAMINED), *range(100, 5_000)]
    )
    job = deliver(make_job, non_card_hits + non_card_hits + make_hits("CARD:1", [50]))
    assert_same_rows(job.result().select("target_id", "rescued"), [("CARD:1", True)])

    job = deliver(make_job, make_hits("other", [0]))
    assert job.result().isEmpty()
    ((state_value,),) = read_state_store(job).select("value.*").collect()
    assert len(state_value) < 200 * MAX_HITS_EXAMINED
