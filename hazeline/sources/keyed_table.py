"""A keyed Parquet table whose upsert cost scales with the affected partitions rather than the table size."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from hazeline import settings
from hazeline.operators.joins import null_safe_join
from hazeline.operators.revisions import latest_per_key
from hazeline.session import create_small_dataframe
from hazeline.sources.commits import Commit, CommitLog
from hazeline.workspace import escape_glob, resolve_hadoop_path

_LAYOUT = "buckets-"
_BATCH = "batch-"
_MERGE = "merge"
_SEGMENT_COLUMN = "_piece"
_SEGMENT_NAME_PATTERN = re.compile(rf"{_SEGMENT_COLUMN}=(\d+)_(-?\d+)_since(\d+)")


class _Segment(NamedTuple):
    """The rows one commit wrote to one partition. Supersedes the partition's segments from commit ``since`` onward."""

    commit: Commit
    since: int
    path: str


class KeyedTable:
    """A table with one current row per key.

    Rows are partitioned by a hash bucket of the first key and, optionally, the year of ``time``, which must be a key.
    Each batch appends a segment to every partition it has rows for. When a partition exceeds ``most_pieces`` segments,
    the newest are compacted, stopping at the first that is much larger than their combined size. Other partitions are
    untouched. Rows hold full values rather than deltas, so writing a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        time: str | None = None,
        most_pieces: int = 16,
    ):
        if time is not None and time not in keys:
            raise ValueError(f"the time, {time!r}, must be one of the keys")
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.time = time
        self.most_pieces = most_pieces
        self._commits = CommitLog(spark, folder)
        self._own_commits: list[Commit] = []

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return len(self._commits.finished()) > 1

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the named batch was committed. Of the fully compacted batches, only the last is tracked."""
        return bool(self._commits.finished(f"{_BATCH}{batch_name}"))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the partitions that the rows of ``near`` map to.

        If ``near`` has the first key but no time column, all years of the matching buckets are read.
        """
        partitions = self._live_pieces()
        if near is not None:
            partition_cols = self._partition()[: 1 + (self.time in near.columns)]
            target_keys = set(near.select(*partition_cols).distinct().collect())
            partitions = {
                key: segments
                for key, segments in partitions.items()
                if key[: len(partition_cols)] in target_keys
            }
        return self._rows_of(list(partitions.values()))

    def put(self, df: DataFrame, batch_name: str = "unnamed") -> None:
        """Atomically upsert the rows of ``df``, which must have unique keys.

        Segments written and compacted by earlier calls are deleted first, giving readers until the next batch to finish.
        """
        if not self._commits.finished():
            with self._commits.new(
                f"{_LAYOUT}{settings.TABLE_BUCKETS.of(self.spark)}"
            ) as layout:
                df.limit(0).write.parquet(layout.path)
        self.retire()
        self._write(df, f"{_BATCH}{batch_name}")
        fragmented = {
            key: segments
            for key, segments in self._live_pieces().items()
            if len(segments) > self.most_pieces
        }
        if fragmented:
            to_compact = {
                key: self._worth_merging(segments)
                for key, segments in fragmented.items()
            }
            since_rows = [
                (*key, segments[0].since) for key, segments in to_compact.items()
            ]
            df = self._rows_of(list(to_compact.values()))
            self._write(
                df,
                _MERGE,
                create_small_dataframe(
                    self.spark, since_rows, "_bucket long, _year int, _since long"
                ),
            )

    def superseded_folders(self) -> list[str]:
        """List the segment folders superseded by compaction but not yet deleted, for a retention policy to remove."""
        live = {
            segment for segments in self._live_pieces().values() for segment in segments
        }
        return [
            segment.path
            for segments in self._pieces().values()
            for segment in segments
            if segment not in live
        ]

    def retire(self) -> None:
        """Delete the superseded segments this instance wrote, along with its commits that have no live segments."""
        if not any(commit.label == _MERGE for commit in self._own_commits[-2:]):
            return
        own_paths = {commit.path for commit in self._own_commits}
        live_commits = {
            segment.commit
            for segments in self._live_pieces().values()
            for segment in segments
        }
        # Keep the last two commits: they include the latest batch, which a restarted stream may look up by name.
        obsolete_commits = [
            commit for commit in self._own_commits[:-2] if commit not in live_commits
        ]
        superseded_paths = [
            path
            for path in self.superseded_folders()
            if path.rpartition("/")[0] in own_paths
        ]
        for folder in [
            *superseded_paths,
            *(commit.path for commit in obsolete_commits),
        ]:
            file_system, path = resolve_hadoop_path(self.spark, folder)
            file_system.delete(path, True)
        self._own_commits = [
            commit for commit in self._own_commits if commit not in obsolete_commits
        ]

    def _layout(self) -> Commit:
        """Return the first commit, which stores the bucket count in its label and the schema in an empty file."""
        commits = self._commits.finished()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return commits[0]

    def _partition(self) -> list[Column]:
        num_buckets = int(self._layout().label.removeprefix(_LAYOUT))
        year = zeroifnull(F.year(self.time)) if self.time else lit(0)
        return [
            pmod(xxhash64(self.keys[0]), lit(num_buckets)).alias("_bucket"),
            year.alias("_year"),
        ]

    def _pieces(self) -> dict[tuple[int, int], list[_Segment]]:
        """Return the segments of each (bucket, year) partition, oldest first."""
        partitions = defaultdict(list)
        for commit, name in self._commits.entries(f"{_SEGMENT_COLUMN}="):
            bucket, year, since = map(
                int, _SEGMENT_NAME_PATTERN.fullmatch(name).groups()
            )
            partitions[bucket, year].append(
                _Segment(commit, since, f"{commit.path}/{name}")
            )
        return partitions

    def _live_pieces(self) -> dict[tuple[int, int], list[_Segment]]:
        live = {}
        for key, segments in self._pieces().items():
            for segment in segments:
                live[key] = [
                    *(
                        older
                        for older in live.get(key, ())
                        if older.since < segment.since
                    ),
                    segment,
                ]
        return live

    def _worth_merging(self, segments: list[_Segment]) -> list[_Segment]:
        hadoop_paths = (
            resolve_hadoop_path(self.spark, segment.path) for segment in segments
        )
        sizes = [fs.getContentSummary(path).getLength() for fs, path in hadoop_paths]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return segments[start:]

    def _rows_of(self, partitions: list[list[_Segment]]) -> DataFrame:
        """Merge on read: deduplicate only the delta segments and anti-join the base segments against their keys."""
        empty_df = self.spark.read.parquet(escape_glob(self._layout().path))
        base_paths = [escape_glob(segments[0].path) for segments in partitions]
        delta_paths = [
            escape_glob(segment.path)
            for segments in partitions
            for segment in segments[1:]
        ]
        reader = self.spark.read.schema(empty_df.schema)
        base_df = reader.parquet(*base_paths) if base_paths else empty_df
        if not delta_paths:
            return base_df
        since = regexp_extract("_metadata.file_path", r"since(\d+)/[^/]*\z", 1).cast(
            "long"
        )
        delta_df = reader.parquet(*delta_paths).withColumn("_since", since)
        has_multiple_deltas = any(len(segments) > 2 for segments in partitions)
        latest_df = (
            latest_per_key(delta_df, self.keys, ["_since"])
            if has_multiple_deltas
            else delta_df
        )
        return null_safe_join(
            base_df, delta_df.select(*self.keys), self.keys, "anti"
        ).unionByName(latest_df.drop("_since"))

    def _write(
        self, df: DataFrame, label: str, since_df: DataFrame | None = None
    ) -> None:
        """Commit one segment per partition. ``since_df`` gives the first commit each supersedes; omit it to append."""
        bucketed_df = df.select("*", *self._partition())
        with self._commits.new(label) as commit:
            if since_df is None:
                bucketed_df = bucketed_df.withColumn("_since", lit(commit.number))
            else:
                bucketed_df = bucketed_df.join(since_df, ["_bucket", "_year"])
            segment_name = format_string(
                "%d_%d_since%d", "_bucket", "_year", "_since"
            ).alias(_SEGMENT_COLUMN)
            # Rebalance so small segments get one file and skewed ones many. Sorting lets key filters skip pages.
            rebalanced_df = bucketed_df.select(*df.columns, segment_name).hint(
                "rebalance", _SEGMENT_COLUMN
            )
            rebalanced_df.sortWithinPartitions(
                _SEGMENT_COLUMN, *self.keys
            ).write.partitionBy(_SEGMENT_COLUMN).parquet(commit.path)
        self._own_commits.append(commit)
