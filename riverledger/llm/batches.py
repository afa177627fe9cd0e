"""Limit the memory used by Arrow batches when passing text to Python workers."""

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame

P = ParamSpec("P")
T = TypeVar("T")

MAX_BATCH_BYTES = 2**21

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(operator: Callable[P, T]) -> Callable[P, T]:
    """Decorate `operator` to limit Arrow batches to `MAX_BATCH_BYTES` in the session of its first DataFrame argument.

    Spark's default suits narrow rows. With text, each task would hold 64 MB off-heap and another 64 MB in its Python
    worker. The setting is not restored, since results are evaluated lazily. An explicitly set limit takes precedence.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        dfs = (
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        conf = next(dfs).sparkSession.conf
        if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
            conf.set(_MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)
        return operator(*args, **kwargs)

    return wrapper
