"""Test scratch tables, versioned tables, resumed runs and incremental updates."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from strandloom.operators.resistance_calls import annotate_args
from strandloom.operators.resistance_counts import build_class_cells, list_present_terms
from strandloom.plans import inputs
from strandloom.plans.catalog import JOBS
from strandloom.runtime import files, scratch
from strandloom.runtime.parallel import run_concurrently
from strandloom.settings import Settings
from strandloom.sinks import versioned
from strandloom.sinks.versioned import VersionedTable
from strandloom.sources.study import Study
from strandloom.workflows.project import Project
from strandloom.workflows.updates import merge_calls
from tests.support import small_study
from tests.support.compare import assert_same_rows, list_data_files


def snapshot_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in list_data_files(folder)}


def test_job_retains_only_scratch_tables_backing_its_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("scratch-*"))

    @scratch.frees_scratch
    def job():
        (intermediate_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(5))
        )
        return scratch.materialize(intermediate_df.filter("id > 2"))

    with scratch.scratch_scope():
        assert job().count() == 2
        assert len(set(checkpoint_dir.glob("scratch-*")) - initial_paths) == 1
    assert set(checkpoint_dir.glob("scratch-*")) == initial_paths


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    def write(path, fail):
        spark.range(3).write.parquet(path)
        if fail:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        files.write_once(
            spark, str(tmp_path / "out"), lambda path: write(path, fail=True)
        )
    assert files.list_visible_names(spark, str(tmp_path)) == []
    for fail in (False, True):
        files.write_once(spark, str(tmp_path / "out"), lambda path: write(path, fail))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_upserts_deletes_replays_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_UPSERTS", 2)
    table, expected = VersionedTable(spark, str(tmp_path), kept_copies=1), {}
    changes = [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"b": [], "c": [5]},
        {"b": [6]},
        {"a": [], "b": [7]},
    ]
    for version, change in enumerate(changes):
        updates_df = spark.createDataFrame(
            [(k, v) for k in change for v in change[k]], "name string, value int"
        )
        keys_df = spark.createDataFrame([(key,) for key in change], "name string")
        table.upsert(updates_df, keys_df, version)
        table.upsert(updates_df.limit(0), keys_df, version)
        expected |= change
        assert_same_rows(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )
    assert len(list(tmp_path.glob("v*"))) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            spark.range(9),
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_project_rejects_changed_settings(spark, tmp_path):
    Project(spark, str(tmp_path))
    with pytest.raises(ValueError, match="other settings"):
        Project(spark, str(tmp_path), Settings(rescue_window=0.05))


def test_project_rejects_changed_input_tables(spark, tmp_path):
    small_study.write_tables({"ontology": small_study.ONTOLOGY}, tmp_path)
    Project(spark, str(tmp_path / "out")).require_unchanged(
        "inputs", Study(spark, str(tmp_path)).fingerprint()
    )
    small_study.write_tables({"ontology": small_study.ONTOLOGY[1:]}, tmp_path)
    with pytest.raises(ValueError, match="other inputs"):
        JOBS["analyze_project"](spark, str(tmp_path), str(tmp_path / "out"))


def test_supplied_stage_is_not_recomputed(spark, study, tmp_path):
    contigs_df = study.contigs
    assert (
        Project(spark, str(tmp_path), supplied={"contigs": contigs_df}).stage(
            "contigs", pytest.fail
        )
        is contigs_df
    )


def test_merge_calls_applies_changes_and_is_idempotent(spark, study, tmp_path):
    path = str(tmp_path)
    calls_df = inputs.resistance_calls(study)
    merge_calls(
        spark,
        path,
        annotate_args(
            inputs.load_resistance_hits(study), study.ontology, 0.05, examined=5
        ),
    )
    changes_df = merge_calls(spark, path, calls_df).filter(
        "sample_name = 's1' AND change != 'unchanged'"
    )
    assert_same_rows(
        changes_df.select("query_id", "change"),
        [("k30_2_2", "deleted"), ("k30_3_1", "inserted")],
    )
    assert_same_rows(VersionedTable(spark, path).read(), calls_df.collect())
    mtimes_after_merge = snapshot_mtimes(tmp_path)
    assert {row.change for row in merge_calls(spark, path, calls_df).collect()} == {
        "unchanged"
    }
    assert snapshot_mtimes(tmp_path) == mtimes_after_merge
