"""Helpers for injecting crashes into a job and checking which files it read or wrote."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Patch a function to raise `SimulatedCrash` on calls whose positional arguments satisfy `when`.

    Matching calls skip the original function unless `after` is true, in which case it runs first.
    """
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield


def files_in(folder: str | Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every Parquet file under `folder`."""
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("*.parquet")}


def make_unreadable(path: Path) -> None:
    """Zero-fill a file so a test can detect reads, preserving its size and timestamps so it appears unmodified."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
