"""Commit log that tracks which appends to the working stores are visible to readers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riverledger.sources import folders
from riverledger.sources.notes import VersionedJson

# Load ID of a seeded store. Always treated as committed, since a seeded store is moved into place atomically.
SEED_LOAD = "seed"


def load_of(folder: str) -> str:
    """Extract the load ID from the path of a store's leaf partition."""
    return folder.rpartition("load_id=")[2]


class CommitLog:
    """The commit log for the stores at `path`. Readers see only rows from `committed` loads.

    A load writes to its own partitions in one or more stores and is then committed with a single rename.
    The log is read once, so stores that share this instance see a consistent snapshot despite concurrent commits.
    If there is no log yet, all existing loads are treated as committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._note = VersionedJson(spark, f"{path}.loads")
        self.committed = self._recorded()

    @contextmanager
    def load(self, load_id: str | None = None) -> Iterator[str]:
        """Yield a load ID for the appends in the block, and commit them atomically if it exits without an error."""
        load_id = load_id or uuid.uuid4().hex
        previous_loads = self._recorded()
        self._note.write(previous_loads)
        self.committed = previous_loads
        yield load_id
        self._note.write(list(dict.fromkeys([*self._recorded(), load_id])))
        self.committed = self._recorded()

    def abandoned(self) -> list[str]:
        """Return the partition directories of uncommitted loads."""
        return [
            f"{self.path}/{folder}"
            for folder in self._folders()
            if load_of(folder) not in self.committed
        ]

    def _folders(self) -> list[str]:
        return folders.list_partitions(self._note.spark, self.path, 3)

    def _recorded(self) -> list[str]:
        if committed_loads := self._note.read():
            return committed_loads
        # Re-read the log after listing: a first load that starts concurrently writes the log before any rows.
        existing_loads = sorted({SEED_LOAD, *map(load_of, self._folders())})
        return self._note.read(existing_loads)
