import pytest

from riverledger import execution
from riverledger.operators import salting


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins (for small tables) and with salted joins (for large tables with skewed keys)."""
    if request.param == "salted":
        monkeypatch.setattr(execution, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)


@pytest.fixture
def several_shards(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
