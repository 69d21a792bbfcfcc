"""Manage a table's versioned folders and track which version is current.

    TABLE/v000001/                    superseded version
    TABLE/v000002/                    current version
    TABLE/_published/v000002-0020     commit marker for v000002, containing its 20-column schema

Markers are append-only, and the last one by name identifies the current version. They let a session
without a metastore recover the table and its exact schema without opening any data files.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cabstand.runtime import filesystem


@dataclass(frozen=True)
class TableVersion:
    """One versioned folder of a table. Columns can be added, but never dropped or changed."""

    name: str
    folder: str
    schema: StructType


@dataclass(frozen=True)
class TableFolders:
    spark: SparkSession
    path: str

    def live(self) -> TableVersion | None:
        """Return the latest published version, if any."""
        markers = self._names(f"{self.path}/_published", r"v\d{6}-\d{4}")
        if not markers:
            return None
        name, _ = markers[-1].split("-")
        schema = json.loads(
            filesystem.read_text(self.spark, f"{self.path}/_published/{markers[-1]}")
        )
        return TableVersion(name, f"{self.path}/{name}", StructType.fromJson(schema))

    def unused(self, schema: StructType) -> TableVersion:
        """Return the next unused version, skipping any folders left behind by failed runs."""
        latest_name = max(self._names(self.path, r"v\d{6}"), default="v0")
        name = f"v{int(latest_name[1:]) + 1:06d}"
        return TableVersion(name, f"{self.path}/{name}", schema)

    def publish(self, version: TableVersion) -> None:
        marker = f"{self.path}/_published/{version.name}-{len(version.schema):04d}"
        filesystem.make_folder(self.spark, version.folder)
        filesystem.write_text(self.spark, marker, version.schema.json())

    def superseded(self) -> list[str]:
        """Return the folders of versions older than the current one."""
        current = self.live()
        names = self._names(self.path, r"v\d{6}")
        return [
            f"{self.path}/{name}" for name in names if current and name < current.name
        ]

    def _names(self, folder: str, pattern: str) -> list[str]:
        names = filesystem.child_names(self.spark, folder)
        return sorted(name for name in names if re.fullmatch(pattern, name))
