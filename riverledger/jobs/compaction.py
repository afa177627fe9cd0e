"""Compact the small files left by appends and deliveries. Readers see the same rows throughout."""

from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.execution import run_concurrently, create_local_df
from riverledger.jobs import publish
from riverledger.sources.workspace import Workspace


class CompactableStore(Protocol):
    """A store that supports compaction: a by-river store or a stream's log."""

    def files(self) -> DataFrame:
        """Return the active data files."""

    def compact(self) -> None:
        """Merge data that is fragmented across several files, leaving the rest unchanged."""

    def superseded(self) -> list[str]:
        """Return the superseded folders, which new readers no longer open."""


def compact(stores: Mapping[str, CompactableStore], workspace: Workspace) -> DataFrame:
    """Compact the stores, then write and return each store's file count and total bytes before and after.

    Superseded folders are reported. They can be deleted once all reads that began before compaction have finished.
    """

    def get_file_stats(store: CompactableStore) -> tuple[int, int]:
        return (
            store.files()
            .agg(F.count("*"), F.expr("coalesce(sum(size_bytes), 0)"))
            .first()
        )

    def compact_store(name: str) -> tuple:
        stats_before = get_file_stats(stores[name])
        stores[name].compact()
        return name, *stats_before, *get_file_stats(stores[name])

    spark = workspace.spark
    report = workspace.compaction_report
    store_stats = run_concurrently(
        spark, *(partial(compact_store, name) for name in stores)
    )
    report.overwrite(create_local_df(spark, store_stats, report.schema).coalesce(1))
    superseded = [
        (name, path) for name, store in stores.items() for path in store.superseded()
    ]
    workspace.report(
        "superseded_folders",
        create_local_df(spark, superseded, "store_name string, path string").coalesce(
            1
        ),
    )
    return report.read()


def compact_river_histories(archive: Archive) -> DataFrame:
    """Compact both by-river stores. If the published store was up to date, it stays marked as up to date."""
    backlog = publish.histories_backlog(archive)
    stores = {
        "working": archive.work.monthly_by_river(),
        "published": archive.public.monthly_by_river(),
    }
    report_df = compact(stores, archive.work)
    if backlog.is_empty():
        backlog.clear()
    return report_df
