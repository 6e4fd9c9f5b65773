"""Test that a ``file:`` folder is accepted on a cluster only if all executors can access it."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from strandloom.runtime import files


@pytest.fixture(autouse=True)
def as_on_a_cluster(monkeypatch):
    monkeypatch.setattr(files, "on_one_machine", lambda spark: False)


def test_accepts_shared_folder_and_removes_probe_files(spark, tmp_path):
    files.require_shared_folder(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rejects_folder_inaccessible_to_executors(spark, tmp_path, monkeypatch):
    original_read_text = DataFrameReader.text

    def read_text_with_missing_file(reader, folder):
        df = original_read_text(reader, folder)
        Path(folder, "0").unlink()
        return df

    monkeypatch.setattr(DataFrameReader, "text", read_text_with_missing_file)
    with pytest.raises(ValueError, match="all executors share"):
        files.require_shared_folder(spark, str(tmp_path))
