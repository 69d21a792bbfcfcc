"""A date-partitioned Parquet table with incremental loads and small-file compaction.

    TABLE/load_step=000000000-0000/DAY=2024-01-10/    first load
    TABLE/load_step=000000001-0000/DAY=2024-01-10/    late-arriving rows from the second load
    TABLE/load_step=000000001-0001/DAY=2024-01-10/    compacted output; supersedes the two above

Each load or compaction is staged and committed with a single rename, so an interruption never exposes a
partial write. Compaction does not modify existing files, so readers keep their snapshot. Concurrent writers
are not supported.

Compaction also writes a manifest of the earlier directories still in use, so readers need not list older steps.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.functions.text import quoted
from cabstand.operators.joins import apply_join_hint
from cabstand.operators.running import running_totals
from cabstand.runtime import filesystem
from cabstand.runtime.scratch import store

TARGET_FILE_BYTES = 128 * 1024 * 1024
_LOAD_STEP_PATTERN = re.compile(r"load_step=(\d{9})-(\d{4})")


def _exclude_compacted_dates(
    partition_dirs: list[str], compacted_dirs: list[str]
) -> list[str]:
    compacted_dates = set(map(posixpath.basename, compacted_dirs))
    return [
        folder
        for folder in partition_dirs
        if posixpath.basename(folder) not in compacted_dates
    ]


class DatePartitionedTable:
    """A table stored in ``folder`` and partitioned by the date column ``day``."""

    def __init__(self, spark: SparkSession, folder: str, day: str) -> None:
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.day = day
        self._written_here: set[str] = set()

    def schema(self) -> StructType:
        """Return the merged schema of all loads, or an empty schema before the first load."""
        if not (steps := self._steps()):
            return StructType()
        schema_json = filesystem.read_text(
            self.spark, f"{self._path(*steps[-1])}/_schema"
        )
        return StructType.fromJson(json.loads(schema_json))

    def read(self) -> DataFrame:
        """Read the current snapshot. A column is null for rows loaded before it was added."""
        return self._scan().selectExpr(*map(quoted, self.schema().names))

    def append(self, df: DataFrame, load_number: int) -> None:
        """Append a load. If ``load_number`` does not exceed the latest one, it is skipped as a replay."""
        if any(committed_load >= load_number for committed_load, _ in self._steps()):
            return
        schema = self.schema()
        stored_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        for name, dtype in df.dtypes:
            if stored_types.get(name.lower(), dtype) != dtype:
                raise TypeError(
                    f"{self.folder} holds {name} as {stored_types[name.lower()]}, not as {dtype}"
                )
        new_fields = [
            field for field in df.schema if field.name.lower() not in stored_types
        ]
        self._publish(
            df.hint("rebalance", self.day),
            StructType([*schema, *new_fields]),
            load_number,
            0,
        )

    def usage(self) -> DataFrame:
        """Return ``rows``, ``files`` and ``bytes`` per date without reading any data columns."""
        metadata = F.col("_metadata")
        per_file = (
            self._scan()
            .groupBy(
                self.day, metadata["file_path"], metadata["file_size"].alias("size")
            )
            .count()
        )
        return per_file.groupBy(self.day).agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
        )

    def merge_small_files(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact partitions with more files than needed at ``target_bytes`` each, and return their dates.

        Each output file has its own task, so large partitions are written in parallel.
        """
        if target_bytes < 1:
            raise ValueError("target_bytes must be at least 1")
        target_files = F.ceil(F.col("bytes") / target_bytes)
        fragmented = (
            self.usage()
            .filter(F.col("files") > target_files)
            .select(self.day, target_files.alias("_files"))
        )
        offsets = running_totals(
            store(fragmented, "dates"), [], [F.col(self.day)], {"_end": F.col("_files")}
        )
        plan = store(offsets, "merges")
        file_counts = dict(
            plan.select(F.col(self.day).cast("string"), "_files").collect()
        )
        if not file_counts:
            return []

        # Hash the file path and row index so duplicate rows spread evenly and retries are deterministic.
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        df = (
            self._scan()
            .withColumn("_place", position_hash)
            .filter(F.col(self.day).isin(*file_counts))
        )
        file_id = (F.col("_end") - 1 - F.pmod("_place", "_files")).cast("int")
        repartitioned = df.join(apply_join_hint(plan), self.day).repartitionById(
            sum(file_counts.values()), file_id
        )
        schema, (load_number, compaction_number) = self.schema(), self._steps()[-1]
        self._publish(
            repartitioned.selectExpr(*map(quoted, schema.names)),
            schema,
            load_number,
            compaction_number + 1,
        )
        return sorted(file_counts)

    def superseded(self) -> list[str]:
        """Return the partition directories superseded by compaction."""
        all_dirs = {
            folder
            for step in self._steps()
            for folder in self._date_folders(self._path(*step))
        }
        return sorted(all_dirs.difference(self._live()))

    def release(self) -> None:
        """Delete superseded directories written by this instance. Older snapshots become unreadable.

        Data from earlier runs is never deleted. It stays in :meth:`superseded` for a retention policy to handle.
        """
        owned_dirs = {
            folder
            for step_dir in self._written_here
            for folder in self._date_folders(step_dir)
        }
        for folder in owned_dirs.difference(self._live()):
            filesystem.remove_folder(self.spark, folder)

    def _path(self, load_number: int, compaction_number: int) -> str:
        return f"{self.folder}/load_step={load_number:09d}-{compaction_number:04d}"

    def _steps(self) -> list[tuple[int, int]]:
        matches = map(
            _LOAD_STEP_PATTERN.fullmatch,
            filesystem.child_names(self.spark, self.folder),
        )
        return sorted((int(match[1]), int(match[2])) for match in matches if match)

    def _date_folders(self, step_dir: str) -> list[str]:
        names = filesystem.child_names(self.spark, step_dir)
        return [
            f"{step_dir}/{name}" for name in names if name.startswith(f"{self.day}=")
        ]

    def _live(self) -> list[str]:
        """Return the active partition directories, replaying earlier steps if a compaction has no manifest."""
        active_dirs, recent_steps = [], []
        for load_number, compaction_number in reversed(self._steps()):
            step_dir = self._path(load_number, compaction_number)
            recent_steps.append((self._date_folders(step_dir), compaction_number))
            if compaction_number and filesystem.is_file(
                self.spark, f"{step_dir}/_kept"
            ):
                manifest = json.loads(
                    filesystem.read_text(self.spark, f"{step_dir}/_kept")
                )
                active_dirs = [f"{self.folder}/{name}" for name in manifest]
                break
        for written_dirs, compaction_number in reversed(recent_steps):
            if compaction_number:
                active_dirs = _exclude_compacted_dates(active_dirs, written_dirs)
            active_dirs += written_dirs
        return active_dirs

    def _scan(self) -> DataFrame:
        if not (schema := self.schema()):
            raise LookupError(f"nothing has been loaded into {self.folder}")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(filesystem.glob_escape, self._live()))
        )

    def _publish(
        self,
        df: DataFrame,
        schema: StructType,
        load_number: int,
        compaction_number: int,
    ) -> None:
        staging_dir = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        step_dir = self._path(load_number, compaction_number)
        df.write.option("maxRecordsPerFile", 0).partitionBy(self.day).parquet(
            staging_dir
        )
        filesystem.write_text(self.spark, f"{staging_dir}/_schema", schema.json())
        if compaction_number:
            retained_dirs = _exclude_compacted_dates(
                self._live(), self._date_folders(staging_dir)
            )
            manifest = [
                folder.removeprefix(f"{self.folder}/") for folder in retained_dirs
            ]
            filesystem.write_text(
                self.spark, f"{staging_dir}/_kept", json.dumps(manifest)
            )
        filesystem.rename(self.spark, staging_dir, step_dir)
        self._written_here.add(step_dir)
