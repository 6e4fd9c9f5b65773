import os
from pathlib import Path

import pytest

from strandloom.runtime import limits
from strandloom.runtime.scratch import scratch_scope
from strandloom.runtime.session import get_local_session
from strandloom.sources.study import Study
from tests.support import small_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a small local SparkSession that retries a failed task once."""
    spark_conf = {
        "spark.master": "local[3, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Expose the temporary directories through a Hadoop file system other than ``file:``.
        "spark.hadoop.fs.viewfs.mounttable.test.link./tmp": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = get_local_session(3, "3g", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def free_scratch_tables():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("small_study")
    small_study.write_tables(small_study.build_tables(), folder)
    return str(folder)


@pytest.fixture(scope="session")
def study(spark, small_dir):
    return Study(spark, small_dir)


@pytest.fixture
def set_limits(spark):
    """Lower size limits so that small inputs exercise the code paths for very large ones."""
    overridden_keys = []

    def override_limits(**overrides):
        for name, value in overrides.items():
            overridden_keys.append(getattr(limits, name.upper()).setting)
            spark.conf.set(overridden_keys[-1], str(value))

    yield override_limits
    for key in overridden_keys:
        spark.conf.unset(key)
