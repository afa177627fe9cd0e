"""Small JSON state that jobs persist between runs."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from riverledger.sources import folders


@dataclass(frozen=True)
class VersionedJson:
    """A JSON value stored in a directory. Each version is a new numbered file, so a crash never leaves a partial one."""

    spark: SparkSession
    path: str

    def read(self, default: Any = None) -> Any:
        """Return the latest value, or `default` if none has been written."""
        version = self._version()
        return (
            json.loads(folders.read_text(self.spark, f"{self.path}/{version}"))
            if version
            else default
        )

    def write(self, value: Any) -> None:
        """Write `value` as a new version, unless it equals the latest value."""
        if value != self.read():
            temp_path = f"{self.path}/draft-{uuid.uuid4().hex}"
            folders.write_text(self.spark, temp_path, json.dumps(value))
            version_path = f"{self.path}/{self._version() + 1}"
            folders.atomic_rename(self.spark, temp_path, version_path)
            folders.note_own(version_path)

    def superseded(self) -> list[str]:
        """Return the paths of older versions and leftover temporary files."""
        latest_version = str(self._version())
        return [
            f"{self.path}/{name}"
            for name in folders.list_children(self.spark, self.path)
            if name != latest_version
        ]

    def _version(self) -> int:
        return max(
            (
                int(name)
                for name in folders.list_children(self.spark, self.path)
                if name.isdigit()
            ),
            default=0,
        )
