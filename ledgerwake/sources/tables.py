"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite Parquet files while reading them, and a failed overwrite loses the table.
Each write therefore goes to a new directory and is committed by creating a small version file that
lists the table's directories. Readers see either the old or the new snapshot, and an interrupted
write leaves the table unchanged.

Data directories contain plain rows. Merge targets have one directory per *range partition*, such
as a million IDs or a day, and a merge rewrites only the affected partitions.

Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.operators.frames import held, create_literal_df
from ledgerwake.operators.merge import DELETED, MergeRule, merge_upsert, drop_deletes
from ledgerwake.operators.ranges import range_name, collect_range_names
from ledgerwake.sources.files import FileSystem, escape_glob

# Frequent appends create many small directories, which are compacted once they reach this count.
MAX_SMALL_PARTS = 100
SMALL_PART_BYTES = 256 * 1024 * 1024

_VERSIONS_PER_FOLDER = 1000
_written_by_this_run: set[str] = set()

# High-water marks, such as the last applied batch ID, are committed atomically with the data.
HighWaterMarks = Mapping[str, int]
# A range-partitioned write can also compute its high-water marks from the rows it just wrote.
HighWaterMarksSpec = HighWaterMarks | Callable[[DataFrame], HighWaterMarks] | None


class Part(NamedTuple):
    """A Parquet directory holding one range partition or ``size`` bytes of appended rows."""

    folder: str
    size: int = 0
    range: str | None = None


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 means the table has never been written."""

    number: int = 0
    schema: str = ""
    parts: tuple[Part, ...] = ()
    ranged_by: str | None = None
    marks: HighWaterMarks = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        version = cls(**json.loads(text))
        return replace(version, parts=tuple(Part(*part) for part in version.parts))

    @property
    def folders(self) -> set[str]:
        return {part.folder for part in self.parts}

    @property
    def ranges(self) -> set[str]:
        return {part.range for part in self.parts if part.range}


class Table:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualify(path)

    def version(self) -> Version:
        """Return the latest committed version."""
        for version_dir in reversed(self._files.names(f"{self.path}/versions")):
            if latest_file := self._files.last_name(
                f"{self.path}/versions/{version_dir}", "*.json"
            ):
                return self._read_version(
                    f"{self.path}/versions/{version_dir}/{latest_file}"
                )
        return Version()

    def exists(self) -> bool:
        return bool(self.version().schema)

    def read(
        self, fallback_schema: str = "", ranges: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``ranges``; later writes don't affect it.

        A missing table reads as empty if ``fallback_schema`` is given, and raises otherwise.
        Unpartitioned rows may belong to any range, so they are always included.
        """
        version = self.version()
        if not (schema := version.schema or fallback_schema):
            raise FileNotFoundError(f"no table has been published in {self.path}")
        selected_ranges = {None, *(version.ranges if ranges is None else ranges)}
        return self._scan(
            [part for part in version.parts if part.range in selected_ranges], schema
        )

    def has_reached(self, marks: HighWaterMarks) -> bool:
        """Return whether the committed high-water marks are at or past all of ``marks``."""
        committed = self.version().marks
        return all(
            name in committed and committed[name] >= value
            for name, value in marks.items()
        )

    def mark(self, marks: HighWaterMarks) -> "Table":
        """Commit high-water marks without changing any rows."""
        base = self.version()
        return self._publish(base, base, marks)

    def replace(self, rows: DataFrame, marks: HighWaterMarks | None = None) -> "Table":
        """Overwrite the table with ``rows``."""
        return self._replace(self.version(), rows, marks)

    def append(self, rows: DataFrame, marks: HighWaterMarks | None = None) -> "Table":
        """Append rows, creating the table if it does not exist."""
        return self.attach(self._write(rows).folder, schema_ddl(rows), marks)

    def attach(
        self, data_dir: str, schema: str, marks: HighWaterMarks | None = None
    ) -> "Table":
        """Register existing Parquet files without copying. A missing directory adds no rows."""
        base = self.version()
        self._require_layout(base, schema, ranged_by=None)
        new_parts = (
            (self._part(data_dir),)
            if FileSystem(self.spark, data_dir).exists(data_dir)
            else ()
        )
        return self._publish(
            base, Version(schema=schema, parts=self._gather(base) + new_parts), marks
        )

    def write_ranges(
        self,
        rows: DataFrame,
        ranged_by: str,
        replacing: Collection[str] | None = None,
        marks: HighWaterMarksSpec = None,
    ) -> "Table":
        """Overwrite ``read(ranges=replacing)``, partitioning by the SQL expression ``ranged_by``.

        Replaced partitions that receive no rows are dropped. Rows for other partitions are
        appended to them.
        """
        return self._write_ranges(self.version(), rows, ranged_by, replacing, marks)

    def upsert(
        self,
        changes_df: DataFrame,
        rule: MergeRule,
        marks: HighWaterMarksSpec = None,
        leaving: Collection[str] = (),
    ) -> "Table":
        """Merge one change per key into the table, creating it if it does not exist.

        Only the affected range partitions are read and rewritten: those containing the changes
        and those that rows are moving out of (``leaving``).
        """
        if not self.exists():
            return self.write_ranges(
                drop_deletes(changes_df), rule.ranged_by, marks=marks
            )
        with held(changes_df, eager=False):
            affected_ranges = collect_range_names(changes_df, rule.ranged_by)
            if not affected_ranges:
                return self.mark(marks) if isinstance(marks, Mapping) else self
            affected_ranges.update(leaving)
            existing_df = self.read(
                schema_ddl(changes_df.drop(DELETED)), affected_ranges
            )
            merged_df = merge_upsert(existing_df, changes_df, rule)
            return self.write_ranges(merged_df, rule.ranged_by, affected_ranges, marks)

    def rewrite(
        self, change: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> "Table":
        """Rewrite the table, optionally applying the transformation ``change``.

        Fails if another writer commits in the meantime, so that writer's rows are not lost.
        """
        base = self.version()
        rows = change(self.read())
        if base.ranged_by:
            return self._write_ranges(base, rows, base.ranged_by)
        return self._replace(base, rows)

    def unused_paths(self) -> list[str]:
        """List old version files and the directories only they reference, for retention cleanup."""
        stale_dirs, old_version_paths = self._superseded()
        existing_dirs = [
            path for path in stale_dirs if FileSystem(self.spark, path).exists(path)
        ]
        return sorted(existing_dirs) + old_version_paths

    def remove_own_earlier_rows(self) -> None:
        """Delete superseded data directories, but only those written by the current run."""
        for data_dir in self._superseded()[0] & _written_by_this_run:
            self._files.delete(data_dir)

    def _superseded(self) -> tuple[set[str], list[str]]:
        *old_version_paths, latest_version_path = self._files.paths(
            f"{self.path}/versions", "*/*.json"
        )
        data_dirs = set().union(
            *(self._read_version(path).folders for path in old_version_paths)
        )
        return (
            data_dirs - self._read_version(latest_version_path).folders,
            old_version_paths,
        )

    def _scan(self, parts: Sequence[Part], schema: str) -> DataFrame:
        # Spark's split size also depends on the file count. Scan the largest appended part
        # separately, because alongside many small files it would get very few tasks.
        by_size = sorted(parts, key=lambda part: part.size)
        if len(parts) < 2 or not by_size[-1].size:
            return self._read(parts, schema)
        return self._read(by_size[-1:], schema).union(self._read(by_size[:-1], schema))

    def _read(self, parts: Sequence[Part], schema: str) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], schema).filter("false")
        return self.spark.read.schema(schema).parquet(
            *[escape_glob(part.folder) for part in parts]
        )

    def _replace(
        self, base: Version, rows: DataFrame, marks: HighWaterMarks | None = None
    ) -> "Table":
        snapshot = Version(schema=schema_ddl(rows), parts=(self._write(rows),))
        return self._publish(base, snapshot, marks)

    def _write_ranges(
        self,
        base: Version,
        rows: DataFrame,
        ranged_by: str,
        replacing: Collection[str] | None = None,
        marks: HighWaterMarksSpec = None,
    ) -> "Table":
        schema = schema_ddl(rows)
        data_dir = self._new_folder()
        retained_parts = []
        if replacing is not None:
            self._require_layout(base, schema, ranged_by)
            retained_parts = [
                part
                for part in base.parts
                if part.range and part.range not in replacing
            ]
        partitioned_df = rows.withColumn("range", range_name(ranged_by)).hint(
            "rebalance", "range"
        )
        partitioned_df.write.partitionBy("range").parquet(data_dir)
        names = self._files.names(data_dir, "range=*")
        new_parts = [
            Part(f"{data_dir}/{name}", range=name.removeprefix("range="))
            for name in names
        ]
        _written_by_this_run.update(part.folder for part in new_parts)
        if callable(marks):
            marks = marks(self._read(new_parts, schema))
        snapshot = Version(
            schema=schema, parts=(*retained_parts, *new_parts), ranged_by=ranged_by
        )
        return self._publish(base, snapshot, marks)

    def _gather(self, base: Version) -> tuple[Part, ...]:
        small_parts = [part for part in base.parts if part.size < SMALL_PART_BYTES]
        if len(small_parts) < MAX_SMALL_PARTS:
            return base.parts
        large_parts = [part for part in base.parts if part.size >= SMALL_PART_BYTES]
        return (
            *large_parts,
            self._write(self._scan(small_parts, base.schema).hint("rebalance")),
        )

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame) -> Part:
        data_dir = self._new_folder()
        rows.write.parquet(data_dir)
        _written_by_this_run.add(data_dir)
        return self._part(data_dir)

    def _part(self, data_dir: str) -> Part:
        fs = FileSystem(self.spark, data_dir)
        return Part(fs.qualify(data_dir), fs.size(data_dir))

    def _require_layout(
        self, base: Version, schema: str, ranged_by: str | None
    ) -> None:
        if base.schema not in ("", schema):
            raise ValueError(f"{self.path} holds ({base.schema}), not ({schema})")
        if base.ranged_by not in (None, ranged_by):
            raise ValueError(f"{self.path} is stored in ranges of {base.ranged_by}")

    def _read_version(self, path: str) -> Version:
        return Version.from_json(self._files.read_text(path))

    def _publish(
        self, base: Version, snapshot: Version, marks: HighWaterMarks | None = None
    ) -> "Table":
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        number = base.number + 1
        version = replace(
            snapshot, number=number, marks={**base.marks, **(marks or {})}
        )
        path = f"{self.path}/versions/{number // _VERSIONS_PER_FOLDER:09d}/{number:012d}.json"
        self._files.create_text(path, json.dumps(asdict(version)))
        return self


def schema_ddl(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string, without nullability."""
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)
