import os
from pathlib import Path

import pytest

from riverledger.session import build_session
from riverledger.sources import ranges
from tests import archives
from tests.sites import Site

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from UTC with daylight saving exposes any accidental conversion out of TIMESTAMP_NTZ.
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return archives.write(
        archives.generate_dirty_archive(seed=1), tmp_path_factory.mktemp("untidy")
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from an input table name or DDL schema and a list of tuples."""
    return lambda schema, rows: archives.create_dataframe(spark, schema, rows)


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_RIVERS", 1)
    return Site(spark, tmp_path)
