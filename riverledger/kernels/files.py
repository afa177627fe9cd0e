"""List, hash and copy files inside tasks. Each row identifies a file or folder by its `path` relative to a root URI."""

import hashlib
import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

# Suffix of the temporary file used while a copy is in progress.
IN_PROGRESS_SUFFIX = ".syncing"

_READ_CHUNK_BYTES = 2**22


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    filesystem, base_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    return filesystem, f"{base_path.rstrip('/')}/"


def open_file(location: str) -> pa.NativeFile | None:
    """Open the file at a URI for random access, or return None if PyArrow cannot access it."""
    try:
        filesystem, path = _opened(location)
        return filesystem.open_input_file(path.rstrip("/"))
    except (pa.ArrowException, OSError):
        return None


def list_folders(
    batches: Iterable[pa.RecordBatch], roots: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """List the files and subfolders of each folder, non-recursively. The `side` column selects the root."""
    resolved_roots = {side: _opened(root) for side, root in roots.items()}
    for folder in (row for batch in batches for row in batch.to_pylist()):
        filesystem, base_path = resolved_roots[folder["side"]]
        entries = [
            {
                "side": folder["side"],
                "path": posixpath.join(folder["path"], entry.base_name),
                "is_folder": not entry.is_file,
                "size_bytes": entry.size or 0,
                "modified_ns": entry.mtime_ns or 0,
            }
            for entry in filesystem.get_file_info(
                fs.FileSelector(base_path + folder["path"], allow_not_found=True)
            )
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _checksum_stream(reader: pa.NativeFile, writer: pa.NativeFile | None = None) -> str:
    """Return the SHA-256 of a stream, also copying its bytes to `writer` if one is given."""
    digest = hashlib.sha256()
    while chunk := reader.read(_READ_CHUNK_BYTES):
        digest.update(chunk)
        if writer is not None:
            writer.write(chunk)
    return digest.hexdigest()


def _open_input_stream(filesystem: fs.FileSystem, path: str) -> pa.NativeFile | None:
    """Open a file without decompressing it, or return None if it was deleted after being listed."""
    try:
        return filesystem.open_input_stream(path, compression=None)
    except FileNotFoundError:
        return None


def add_checksums(
    batches: Iterable[pa.RecordBatch], roots: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Add the SHA-256 of each file as `checksum`, which is null if the file no longer exists."""
    resolved_roots = {side: _opened(root) for side, root in roots.items()}

    def compute_checksum(side: str, path: str) -> str | None:
        filesystem, base_path = resolved_roots[side]
        if (reader := _open_input_stream(filesystem, base_path + path)) is None:
            return None
        with reader:
            return _checksum_stream(reader)

    for batch in batches:
        checksums = map(
            compute_checksum, batch["side"].to_pylist(), batch["path"].to_pylist()
        )
        yield batch.append_column("checksum", pa.array(checksums, pa.string()))


def copy(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Copy each listed file to the same path under `target`, adding `is_blocked`, `checksum` and `copied_ns`.

    Each file is written to a hidden temporary file and then renamed. The temporary name is derived from the path, so a
    retry overwrites anything left by an interrupted attempt. A file that was deleted or modified after its `size_bytes`
    and `modified_ns` were listed is not committed, and its `checksum` and `copied_ns` are null. The same applies when
    `is_blocked` is true: the target has a folder at that path, or a file in place of one of its parent folders.
    """
    (source_fs, source_base), (target_fs, target_base) = _opened(source), _opened(
        target
    )

    def is_unchanged(file: dict) -> bool:
        current_info = source_fs.get_file_info(source_base + file["path"])
        # An object store may report whole seconds for a single file but higher precision in a listing.
        return (
            current_info.size == file["size_bytes"]
            and (current_info.mtime_ns or 0) <= file["modified_ns"]
        )

    @cache
    def can_be_folder(path: str) -> bool:
        if not path:
            return True
        return (
            can_be_folder(posixpath.dirname(path))
            and not target_fs.get_file_info(target_base + path).is_file
        )

    def is_blocked(path: str) -> bool:
        is_parent_valid = can_be_folder(posixpath.dirname(path))
        return (
            not is_parent_valid
            or target_fs.get_file_info(target_base + path).type == fs.FileType.Directory
        )

    def copy_file(file: dict) -> tuple[str | None, int | None]:
        if file["is_blocked"]:
            return None, None
        if (
            not is_unchanged(file)
            or (reader := _open_input_stream(source_fs, source_base + file["path"]))
            is None
        ):
            return None, None
        target_path = target_base + file["path"]
        temp_path = f"{posixpath.dirname(target_path)}/.{hashlib.sha256(file['path'].encode()).hexdigest()}{IN_PROGRESS_SUFFIX}"
        with reader:
            target_fs.create_dir(posixpath.dirname(target_path))
            with target_fs.open_output_stream(temp_path, compression=None) as writer:
                checksum = _checksum_stream(reader, writer)
        if not is_unchanged(file):
            return None, None
        target_fs.move(temp_path, target_path)
        return checksum, target_fs.get_file_info(target_path).mtime_ns or 0

    for input_batch in filter(len, batches):
        batch = input_batch.append_column(
            "is_blocked",
            pa.array(map(is_blocked, input_batch["path"].to_pylist()), pa.bool_()),
        )
        checksums, mtimes = zip(*map(copy_file, batch.to_pylist()), strict=True)
        with_checksum = batch.append_column(
            "checksum", pa.array(checksums, pa.string())
        )
        yield with_checksum.append_column("copied_ns", pa.array(mtimes, pa.int64()))


def read_footer_values(
    batches: Iterable[pa.RecordBatch], key: bytes
) -> Iterator[pa.RecordBatch]:
    """Read the `value` of `key` from the footer metadata of the Parquet file at each `location`, or null if absent."""

    def read_value(location: str) -> bytes | None:
        filesystem, path = _opened(location)
        return (
            pq.read_metadata(path.rstrip("/"), filesystem=filesystem).metadata or {}
        ).get(key)

    for batch in batches:
        yield pa.record_batch(
            {
                "value": pa.array(
                    map(read_value, batch["location"].to_pylist()), pa.binary()
                )
            }
        )
