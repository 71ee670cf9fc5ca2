"""Versioned Parquet tables that can be rewritten while other jobs read them.

Spark cannot overwrite the folder it reads from, and a failed overwrite leaves a partial table. Each write therefore
goes to a new folder and is committed by a numbered JSON manifest that lists the table's folders::

    _versions/0000000002.json
    write-1f0c.../event_date=2025-03-03/part-*.parquet
    write-9b7e.../event_date=2025-03-04/part-*.parquet

Readers see the previous version until the new manifest is committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from roadpulse.functions.clock import utc_date
from roadpulse.sources.files import Files
from roadpulse.sources.tables import create_empty_df
from roadpulse.sources.workspace import write_parquet

DATE_PARTITION_COLUMN = "event_date"
# The partition value that Spark uses for a null date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's staging folder for uncommitted output files.
TEMP_FOLDER = "_temporary"
RETAINED_VERSIONS = 100


def folder_date(folder: str) -> str | None:
    """Return a folder's date partition value as a string, or None if it is not partitioned by date."""
    return folder.partition(f"/{DATE_PARTITION_COLUMN}=")[2] or None


@dataclass(frozen=True)
class Snapshot:
    """The data folders of one table version and the metadata (``notes``) committed with it."""

    table: VersionedTable
    version: int
    folders: tuple[str, ...]
    notes: Mapping[str, object]

    def read(self) -> DataFrame:
        table = self.table
        if not self.folders:
            return create_empty_df(table.spark, table.schema)
        reader = table.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{table.path}/{folder}" for folder in self.folders))

    def where(self, predicate: Callable[[str], bool]) -> Snapshot:
        """Filter the snapshot to the folders whose name satisfies ``predicate``."""
        return replace(self, folders=tuple(filter(predicate, self.folders)))

    def holding(self, dates: Iterable[str]) -> Snapshot:
        """Prune the snapshot to the given date partitions, plus any folders not partitioned by date."""
        target_dates = {None, *dates}
        return self.where(lambda folder: folder_date(folder) in target_dates)

    def dates(self) -> set[str]:
        """Return the distinct dates in the snapshot. Only folders not partitioned by date are scanned."""
        dates = set(map(folder_date, self.folders))
        if None in dates:
            dates |= self.table.dates_of(self.holding([]).read())
        return dates - {None}


class VersionedTable:
    """A table with atomic commits.

    If ``dated_by`` is set, rows are partitioned by the UTC date of that timestamp column, so that jobs can read
    and overwrite individual partitions.

    An instance only deletes files that it wrote itself. Unreferenced folders from earlier runs are left
    in place; ``unused_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.dated_by = dated_by
        self._files = Files(spark, path)
        self._own_folders: set[str] = set()
        self._own_versions: list[str] = []
        self._replaced: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been committed yet."""
        versions = self._files.names(f"{self.path}/_versions")
        if not versions:
            return Snapshot(self, 0, (), {})
        manifest = json.loads(
            self._files.read_text(f"{self.path}/_versions/{versions[-1]}")
        )
        return Snapshot(
            self, manifest["version"], tuple(manifest["folders"]), manifest["notes"]
        )

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def dates_of(self, df: DataFrame) -> set[str]:
        """Return the date partition values that the rows of ``df`` map to."""
        date = coalesce(
            utc_date(self.dated_by).cast("string"), lit(NULL_DATE_PARTITION)
        )
        return {row.date for row in df.select(date.alias("date")).distinct().collect()}

    def stage(self, df: DataFrame, few_files: bool = False) -> Snapshot:
        """Write ``df`` to a new folder that becomes part of the table on ``commit``.

        ``few_files`` adds a rebalance shuffle that compacts small date partitions into one file and splits large ones.
        """
        if self.dated_by is None:
            return self.stage_undated(df.hint("rebalance") if few_files else df)
        dated_df = df.withColumn(DATE_PARTITION_COLUMN, utc_date(self.dated_by))
        write_dir = self._write(
            (
                dated_df.hint("rebalance", DATE_PARTITION_COLUMN)
                if few_files
                else dated_df
            ),
            DATE_PARTITION_COLUMN,
        )
        return self._own(
            f"{write_dir}/{name}"
            for name in self._files.names(f"{self.path}/{write_dir}")
        )

    def stage_undated(self, df: DataFrame, *partition_cols: str) -> Snapshot:
        """Like ``stage``, but without date partitioning. Optionally partition by ``partition_cols`` instead."""
        return self._own([self._write(df, *partition_cols)])

    def commit(
        self,
        staged: Snapshot | None,
        replacing: Snapshot | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically add the staged folders, drop those in ``replacing`` and save ``notes``.

        Folders added by concurrent commits are preserved. Fail if another job has replaced any of the same folders.
        """
        added, dropped = (
            set(snapshot.folders if snapshot else ())
            for snapshot in (staged, replacing)
        )
        while not self._try_commit(added, dropped, notes or {}):
            pass
        # The replaced version may still have active readers, so defer deleting its folders until the next commit.
        self._remove_own(self._replaced)
        self._replaced = dropped

    def erase_replaced(self) -> None:
        """Delete the folders replaced by the last commit without waiting for active readers."""
        self._remove_own(self._replaced)

    def unused_folders(self) -> list[str]:
        """List data paths not referenced by the current version: replaced, orphaned or still being written."""
        referenced = set(self.snapshot().folders)
        candidates = []
        for write_dir in self._files.names(self.path):
            children = [
                f"{write_dir}/{name}"
                for name in self._files.names(f"{self.path}/{write_dir}")
            ]
            candidates += children if all(map(folder_date, children)) else [write_dir]
            if self._files.exists(f"{self.path}/{write_dir}/{TEMP_FOLDER}"):
                candidates.append(f"{write_dir}/{TEMP_FOLDER}")
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        write_dir = f"write-{uuid.uuid4().hex}"
        write_parquet(df, f"{self.path}/{write_dir}", *partition_cols)
        return write_dir

    def _own(self, folders: Iterable[str]) -> Snapshot:
        staged = Snapshot(self, 0, tuple(folders), {})
        self._own_folders.update(staged.folders)
        return staged

    def _try_commit(
        self, added: set[str], dropped: set[str], notes: Mapping[str, object]
    ) -> bool:
        """Write the next manifest. Return False if a concurrent job committed that version first."""
        current = self.snapshot()
        if not dropped.issubset(current.folders):
            raise RuntimeError(
                f"another job has rewritten the same part of {self.path}"
            )
        manifest = {
            "version": current.version + 1,
            "folders": sorted(set(current.folders) - dropped | added),
            "notes": {**current.notes, **notes},
        }
        staging_path = f"{self.path}/_versions/_draft-{uuid.uuid4().hex}"
        final_path = f"{self.path}/_versions/{manifest['version']:010d}.json"
        self._files.write_text(staging_path, json.dumps(manifest))
        try:
            self._files.rename(staging_path, final_path)
        except FileExistsError:
            self._files.remove(staging_path)
            return False
        self._own_versions.append(final_path)
        if len(self._own_versions) > RETAINED_VERSIONS:
            self._files.remove(self._own_versions.pop(0))
        return True

    def _remove_own(self, folders: set[str]) -> None:
        for folder in folders & self._own_folders:
            self._own_folders.remove(folder)
            self._files.remove(f"{self.path}/{folder}")
            write_path = f"{self.path}/{folder.partition('/')[0]}"
            if not self._files.names(write_path):
                self._files.remove(write_path)
