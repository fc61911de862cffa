"""Landing zone of JSON Lines files, partitioned by table and date.

Two directory layouts are supported: ``<table>/dt=<date>/``, written by direct uploads, and
``table_name=<table>/dt=<date>/``, written by the landing stream.

Spark ignores names that start with a dot or an underscore and cannot open names containing a colon.
Such files are restored under a reversibly escaped name or, if uploaded, read from an escaped copy.
In both cases they are loaded and reported under their original name.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from ledgerwake.operators.frames import create_literal_df, union_all
from ledgerwake.session import preferring, scratch_folder
from ledgerwake.sources.files import FileSystem, escape_glob

_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ESCAPED = "~~"
_UNREADABLE_NAME_PATTERN = re.compile(r"(^|/)[._]|:|\._COPYING_$")
# Non-data files left by uploaders: incomplete uploads and hidden markers such as _SUCCESS.
_NON_DATA_FILE_PATTERN = re.compile(
    r"/_temporary/|\._COPYING_$|/[._](?![^/]*\.(jsonl?|ndjson|txt)$)[^/]*$"
)


def table_from_path(path_col: str) -> Column:
    """Extract the table name from the top-level directory of a relative path."""
    return regexp_extract(path_col, "^(?:table_name=)?([^/]*)/", 1)


def date_from_path(path_col: str) -> Column:
    """Extract the partition date from a relative path, or null if it is missing or invalid."""
    date_str = regexp_extract(path_col, "^[^/]*/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return date_str.try_cast("date")


class LandingZone:
    """Landing files under ``root``, identified by their relative paths."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self._stream_log = f"{self.root}/_spark_metadata"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LandingZone":
        """Create an empty landing zone in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "landing"))

    def is_streamed(self) -> bool:
        """Return whether this zone is a streaming sink, where only committed files are valid."""
        return self._files.exists(self._stream_log)

    def stamps(self, tables: Sequence[str], day: date | None = None) -> dict[str, int]:
        """Map each input location to a change token that changes when a new file arrives.

        The locations are the tables' date partitions. For a streaming sink, the only location is
        its metadata log, and the token is the latest batch ID.
        """
        if self.is_streamed():
            return {self._stream_log: max(self._logged_batches(), default=-1)}
        table_dirs = [
            f"{self.root}/{prefix}{name}"
            for name in tables
            for prefix in ("", "table_name=")
        ]
        if day:
            partition_dirs = filter(
                self._files.exists,
                (f"{table_dir}/dt={day}" for table_dir in table_dirs),
            )
        else:
            partition_dirs = (
                path
                for table_dir in table_dirs
                for path in self._files.children(table_dir)
            )
        return {path: self._files.stamp(path) for path in partition_dirs}

    def list_files(
        self, previous_tokens: Mapping[str, int], at_once: int
    ) -> Iterator[DataFrame]:
        """Yield ``file_path`` and ``stored_path`` of potentially new files in these locations."""
        if self._stream_log in previous_tokens:
            listings = [self._committed_after(previous_tokens[self._stream_log])]
        else:
            paths = (
                path
                for location in previous_tokens
                for path in self._files.files_below(location)
            )
            relative_paths = (path.removeprefix(f"{self.root}/") for path in paths)
            data_files = (
                {"stored_path": path}
                for path in relative_paths
                if not _NON_DATA_FILE_PATTERN.search(path)
            )
            listings = (
                create_literal_df(self.spark, chunk, "stored_path string")
                for chunk in chunked(data_files, at_once)
            )
        return (
            df.withColumn("file_path", _unescape_path("stored_path")) for df in listings
        )

    def read_lines(self, stored_paths: Sequence[str] | None = None) -> DataFrame:
        """Read files (all by default) as ``file_path``, ``line_order`` and ``line_text``."""
        if stored_paths is None:
            return self._lines([self.root])
        readable_paths = [
            f"{self.root}/{p}"
            for p in stored_paths
            if not _UNREADABLE_NAME_PATTERN.search(p)
        ]
        dfs = [self._lines(readable_paths)] if readable_paths else []
        if unreadable_paths := list(
            filter(_UNREADABLE_NAME_PATTERN.search, stored_paths)
        ):
            scratch_zone = LandingZone.scratch(self.spark)
            escaped_paths = [
                f"{scratch_zone.root}/{_escape_path(path)}" for path in unreadable_paths
            ]
            for path, escaped_path in zip(unreadable_paths, escaped_paths):
                self._files.copy_to(
                    scratch_zone._files, f"{self.root}/{path}", escaped_path
                )
            dfs.append(scratch_zone._lines(escaped_paths))
        return union_all(dfs)

    def restore(self, archive_df: DataFrame) -> "LandingZone":
        """Restore archived lines to their original files without overwriting existing files.

        Spark generates its own output file names, so each file is staged and then renamed.
        """
        staging_dir = f"{self.root}/_drafts-{uuid.uuid4().hex}"
        lines_df = archive_df.withColumn("draft", md5("file_path"))
        sorted_df = lines_df.repartition("draft").sortWithinPartitions(
            "draft", "line_no"
        )
        writer = sorted_df.select("draft", "line_text").write.partitionBy("draft")
        writer.options(maxRecordsPerFile=0, compression="none").text(staging_dir)
        for file_path, path_hash in (
            lines_df.select("file_path", "draft").distinct().toLocalIterator()
        ):
            if ".." in file_path.split("/"):
                raise ValueError(f"{file_path!r} leads out of the landing zone")
            if not self._files.exists(
                target := f"{self.root}/{_escape_path(file_path)}"
            ):
                self._files.move(
                    *self._files.paths(f"{staging_dir}/draft={path_hash}", "part-*"),
                    target,
                )
        self._files.delete(staging_dir)
        return self

    def _logged_batches(self) -> dict[int, str]:
        names = self._files.names(self._stream_log, "[0-9]*")
        return {int(name.removesuffix(".compact")): name for name in names}

    def _committed_after(self, last_batch_id: int) -> DataFrame:
        """List the files committed after ``last_batch_id``, excluding output from failed tasks.

        A compacted log file also includes all earlier entries. Spark's file sources cannot read a
        sink's metadata log, so it is read through the SparkContext.
        """
        batches = self._logged_batches()
        start_id = max(
            [
                last_batch_id + 1,
                *(n for n, name in batches.items() if name.endswith(".compact")),
            ]
        )
        names = ",".join(
            name for batch_id, name in batches.items() if batch_id >= start_id
        )
        log_rdd = self.spark.sparkContext.textFile(
            f"{escape_glob(self._stream_log)}/{{{names}}}"
        )
        files_df = self.spark.read.json(log_rdd, "path string").filter(
            "path is not null"
        )
        return files_df.selectExpr(f"{self._relative('path')} as stored_path")

    def _lines(self, paths: Sequence[str]) -> DataFrame:
        # Cap listing parallelism: by default, Spark runs one task per path just to get file sizes.
        parallelism = str(4 * self.spark.sparkContext.defaultParallelism)
        with preferring(self.spark, {_LISTING_TASKS: parallelism}):
            lines_df = self.spark.read.text(
                [escape_glob(path) for path in paths],
                lineSep="\n",
                recursiveFileLookup=True,
            )
        line_order = struct(
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
        )
        stored_path = expr(self._relative("_metadata.file_path"))
        return lines_df.withColumn("stored_path", stored_path).select(
            _unescape_path("stored_path").alias("file_path"),
            line_order.alias("line_order"),
            col("value").alias("line_text"),
        )

    def _relative(self, url_col: str) -> str:
        root_length = len(re.sub(_SCHEME_AND_HOST, "", self.root).rstrip("/"))
        decode_expr = f"url_decode(replace({url_col}, '+', '%2B'))"
        return f"substring(regexp_replace({decode_expr}, '{_SCHEME_AND_HOST}', ''), {root_length + 2})"


def chunked(items: Iterable, size: int) -> Iterator[list]:
    """Split ``items`` into lists of at most ``size`` elements."""
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def _escape_path(file_path: str) -> str:
    def escape_segment(segment: str) -> str:
        if (
            segment
            and not segment.startswith(_ESCAPED)
            and not _UNREADABLE_NAME_PATTERN.search(segment)
        ):
            return segment
        return _ESCAPED + quote(segment, safe="").replace("_", "%5F")

    return "/".join(map(escape_segment, file_path.split("/")))


def _unescape_path(path_col: str) -> Column:
    decode_expr = (
        f"coalesce(try_url_decode(substring(name, {len(_ESCAPED) + 1})), name)"
    )
    segment_lambda = f"name -> if(startswith(name, '{_ESCAPED}'), {decode_expr}, name)"
    path_expr = f"array_join(transform(split({path_col}, '/'), {segment_lambda}), '/')"
    return expr(f"if(contains({path_col}, '{_ESCAPED}'), {path_expr}, {path_col})")
