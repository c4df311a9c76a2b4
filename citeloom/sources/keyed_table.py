"""A Parquet table that supports keyed upserts and deletes without a full rewrite per merge (merge-on-read).

The table is a directory of commits, each an ordinary, immutable Spark output::

    0000000000-snapshot/      all rows
    0000000001-<label>/       the delta written by one merge
    0000000002-<label>/
    0000000003-folded/        all deltas since the snapshot, compacted

A commit becomes visible once Spark writes its success marker, so an interrupted merge leaves the table unchanged.
Merge cost is proportional to the size of the changes. Reads apply the deltas to the latest snapshot. Deltas are
periodically compacted into one commit, and the snapshot is rewritten only once they reach a set fraction of its size.
Concurrent writers are not supported.

Each commit is partitioned into ``_bucket=<n>`` directories by a hash of the first key column, so point lookups
scan only the matching buckets. An empty table in ``layout/`` stores the schema and the bucket count.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from citeloom.operators.merge import (
    GENERATION,
    classify_merge_actions,
    get_latest_generation,
    merge_changed_keys,
)
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import broadcast_if_small
from citeloom.sources import paths
from citeloom.sources.files import create_inline_table, sink_parquet

TOMBSTONE_COLUMN = "_removed"
BUCKET_COLUMN = "_bucket"
SNAPSHOT_LABEL = "snapshot"
COMPACTED_LABEL = "folded"


class _Output(NamedTuple):
    generation: int
    label: str
    folder: str

    @property
    def is_merge(self) -> bool:
        return self.label not in (SNAPSHOT_LABEL, COMPACTED_LABEL)


@dataclass
class KeyedTable:
    """A keyed table at ``path``. Rows that share a key, such as a publication's authorships, are replaced together.

    For each key, the version with the highest ``order_by`` values wins. Ties go to the most recent merge.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    merges_per_compaction: int = 32
    changed_share_per_snapshot: float = 0.2

    def __post_init__(self) -> None:
        self._schema: StructType | None = None
        self._listed: list[_Output] | None = None

    def initialize(self, df: DataFrame, buckets: int = 1) -> None:
        """Write the initial snapshot, which fixes the schema and bucket count. No-op if the table already exists."""
        if not self._finished():
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
            self._schema = df.schema.toNullable().add(
                BUCKET_COLUMN, "integer", metadata={"buckets": buckets}
            )
            sink_parquet(
                create_inline_table(self.spark, [], self._schema), f"{self.path}/layout"
            )
            self._write(df, SNAPSHOT_LABEL)

    def merge(self, changes: DataFrame, label: str | None = None) -> None:
        """Upsert ``changes``, which must contain one version per key.

        A row with ``_removed`` set to true is a tombstone that deletes its key. A merge whose ``label`` is already
        committed is skipped, which makes replays idempotent.
        """
        label = label or uuid.uuid4().hex
        if label in (SNAPSHOT_LABEL, COMPACTED_LABEL) or not re.fullmatch(
            r"[\w.-]+", label
        ):
            raise ValueError(f"{label!r} cannot name a merge's folder")
        if self.has_merged(label):
            return
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        self._write(changes, label)
        if (
            sum(commit.is_merge for commit in self._live())
            >= self.merges_per_compaction
        ):
            self.compact()

    def has_merged(self, label: str) -> bool:
        """Return whether a merge with this label has been committed."""
        return any(commit.label == label for commit in self._finished())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the merge labelled ``before``."""
        self._listed = None
        return self._visible(self._overlaid(self._live(before)))

    def read_with_actions(self, label: str) -> DataFrame:
        """Read the table as of the merge labelled ``label``, with its ``action`` per row: updated, inserted or kept."""
        merge_commit = {commit.label: commit for commit in self._finished()}[label]
        merged = self._overlaid([*self._live(label), merge_commit])
        is_new = col(GENERATION) == merge_commit.generation
        return self._visible(
            classify_merge_actions(self.read(before=label), merged, self.keys, is_new)
        )

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but semi-joined on the columns of ``keys_df``, which must include the first key."""
        bucket_ids = None
        if self._bucket_count() > 1:
            bucket_ids = [
                row[0] for row in keys_df.select(self._bucket()).distinct().collect()
            ]
        df = union_all(
            [self._scan(commit, bucket_ids) for commit in self._live(before)]
        )
        matched = df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")
        return self._visible(get_latest_generation(matched, self.keys, self.order_by))

    def compact(self) -> None:
        """Compact the deltas into one commit or a new snapshot. Tombstones are kept to override late, older changes."""
        snapshot, *deltas = self._live()
        snapshot_size, *delta_sizes = (
            paths.size_in_bytes(self.spark, commit.folder)
            for commit in (snapshot, *deltas)
        )
        if sum(delta_sizes) >= self.changed_share_per_snapshot * snapshot_size:
            self._write(
                self._overlaid([snapshot, *deltas]).drop(GENERATION), SNAPSHOT_LABEL
            )
        elif deltas:
            self._write(self._overlaid(deltas).drop(GENERATION), COMPACTED_LABEL)

    def superseded_folders(self) -> list[str]:
        """List the commit directories not needed for reads or for replaying the last merge. Does not delete them."""
        commits, required = self._finished(), set(self._live())
        for last_merge in [commit for commit in commits if commit.is_merge][-1:]:
            required |= {*self._live(before=last_merge.label), last_merge}
        return [commit.folder for commit in commits if commit not in required]

    def _outputs(self, suffix: str = "") -> list[_Output]:
        commit_dirs = [
            path.removesuffix(suffix)
            for path in paths.glob(self.spark, f"{self.path}/[0-9]*-*{suffix}")
        ]
        name_parts = [path.rpartition("/")[2].partition("-") for path in commit_dirs]
        return sorted(
            _Output(int(number), label, path)
            for (number, _, label), path in zip(name_parts, commit_dirs)
        )

    def _finished(self) -> list[_Output]:
        # The single writer tracks its own commits, so the directory is listed only on the first call and on full reads.
        if not self._listed:
            self._listed = self._outputs(f"/{paths.SUCCESS_MARKER}")
        return self._listed

    def _live(self, before: str | None = None) -> list[_Output]:
        active: list[_Output] = []
        for commit in self._finished():
            if commit.label == before:
                break
            retained = {SNAPSHOT_LABEL: [], COMPACTED_LABEL: active[:1]}.get(
                commit.label, active
            )
            active = [*retained, commit]
        if not active:
            raise FileNotFoundError(f"No table has been initialized at {self.path}")
        return active

    def _write(self, df: DataFrame, label: str) -> None:
        commits = self._finished()
        generation = commits[-1].generation + 1 if commits else 0
        while paths.exists(
            self.spark, commit_dir := f"{self.path}/{generation:010}-{label}"
        ):
            generation += 1
        df = df.withColumn(BUCKET_COLUMN, self._bucket()).to(self._stored_schema())
        self._listed = None
        if self._bucket_count() > 1:
            df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
                BUCKET_COLUMN
            ).parquet(commit_dir)
        else:
            df.write.parquet(commit_dir)
        self._listed = [*commits, _Output(generation, label, commit_dir)]

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(f"{self.path}/layout").schema
        return self._schema

    def _bucket_count(self) -> int:
        return self._stored_schema()[BUCKET_COLUMN].metadata["buckets"]

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(col(self.keys[0]).cast("string")), lit(self._bucket_count())
        ).cast("int")

    def _scan(self, commit: _Output, buckets: Sequence[int] | None = None) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        scan_dirs = [commit.folder]
        if buckets is not None and len(buckets) < self._bucket_count():
            scan_dirs = paths.glob(
                self.spark,
                f"{commit.folder}/{BUCKET_COLUMN}={{{','.join(map(str, buckets))}}}",
            )
        df = reader.option("basePath", commit.folder).parquet(*scan_dirs)
        return df.drop(BUCKET_COLUMN).withColumn(GENERATION, lit(commit.generation))

    def _overlaid(self, commits: Sequence[_Output]) -> DataFrame:
        snapshot, *deltas = map(self._scan, commits)
        return (
            merge_changed_keys(snapshot, union_all(deltas), self.keys, self.order_by)
            if deltas
            else snapshot
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN, GENERATION)


def init_table(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    buckets: int = 1,
) -> KeyedTable:
    """Return the keyed table at ``path``, initializing it from ``df`` if it does not exist."""
    table = KeyedTable(df.sparkSession, path, keys, order_by)
    table.initialize(df, buckets)
    return table
