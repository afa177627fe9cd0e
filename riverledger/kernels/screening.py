"""Validate Parquet files inside tasks, first by reading their footers and then by decoding each row group."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

from riverledger.kernels.files import open_file

ROW_GROUP_SCHEMA = "file_name string, location string, row_group bigint, row_count bigint, fault string"

_ROW_GROUP_ARROW_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "location": "string",
        "row_group": "int64",
        "row_count": "int64",
        "fault": "string",
    }
)

# Arrow can raise either exception type for corrupt data.
_READ_ERRORS = (pa.ArrowException, OSError)

_open_parquet = partial(
    pq.ParquetFile, coerce_int96_timestamp_unit="us", page_checksum_verification=True
)


def _get_schema_error(schema: pa.Schema, types: Mapping[str, str]) -> str | None:
    actual_types = {field.name.lower(): str(field.type) for field in schema}
    if not actual_types.keys() >= types.keys():
        return "missing_columns"
    return (
        None
        if all(
            re.fullmatch(pattern, actual_types[name]) for name, pattern in types.items()
        )
        else "wrong_types"
    )


def row_groups(
    batches: Iterable[pa.RecordBatch], types: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per `row_group` of the file at each `location`, or a single `fault` row if its footer is invalid.

    `types` maps each column to a regex for its Arrow type. A file that PyArrow cannot access produces no rows.
    """

    def list_row_groups(location: str) -> list[dict]:
        if (stream := open_file(location)) is None:
            return []
        with stream:
            try:
                parquet_file = _open_parquet(stream)
            except _READ_ERRORS:
                return [{"fault": "unreadable"}]
            if error := _get_schema_error(parquet_file.schema_arrow, types):
                return [{"fault": error}]
            row_counts = (
                parquet_file.metadata.row_group(i).num_rows
                for i in range(parquet_file.num_row_groups)
            )
            return [
                {"row_group": i, "row_count": count}
                for i, count in enumerate(row_counts)
            ] or [{"row_count": 0}]

    for file_row in (row for batch in batches for row in batch.to_pylist()):
        yield pa.RecordBatch.from_pylist(
            [file_row | group for group in list_row_groups(file_row["location"])],
            _ROW_GROUP_ARROW_SCHEMA,
        )


def decode(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Set `fault` on each row group whose `columns` cannot be decoded or whose `keys` contain nulls."""

    def find_error(group: dict) -> str | None:
        if not group["row_count"] or (stream := open_file(group["location"])) is None:
            return group["fault"]
        with stream:
            try:
                parquet_file = _open_parquet(stream)
                actual_names = {
                    name.lower(): name for name in parquet_file.schema_arrow.names
                }
                projection = [actual_names[name] for name in columns]
                for rows in parquet_file.iter_batches(
                    row_groups=[group["row_group"]],
                    columns=projection,
                    use_threads=False,
                ):
                    if any(rows[actual_names[key]].null_count for key in keys):
                        return "missing_keys"
            except _READ_ERRORS:
                return "damaged"
        return None

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [group | {"fault": find_error(group)} for group in batch.to_pylist()],
            _ROW_GROUP_ARROW_SCHEMA,
        )
