"""Versioned tables stored as plain Parquet, with one numbered directory per batch.

A version is committed only once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the
table unchanged. Writing an existing version overwrites it, which makes batch replays idempotent. Concurrent
writers are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sieve import Sieve
from tallyhouse.operators.top import top_ranked_per_group
from tallyhouse.sources import files
from tallyhouse.sources.parquet import read_partitions
from tallyhouse.tables import BOOLEAN, LONG, extend_schema

# A key filter: either a DataFrame of values for some key columns, or a predicate on key columns.
Keys = DataFrame | Column


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``version=N`` partition per batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def versions(self, before: int | None = None) -> list[int]:
        markers = files.glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        versions = (int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers)
        return sorted(
            version for version in versions if before is None or version < before
        )

    def write(self, df: DataFrame, version: int) -> None:
        writer = files.compressed_writer(df.select(*self.schema.names)).mode(
            "overwrite"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self.folder(version)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed versions, or only those earlier than ``before``."""
        return self.read_versions(self.versions(before)).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        partition_paths = [self.folder(version) for version in versions]
        return read_partitions(
            self.spark,
            self.path,
            extend_schema(self.schema, version=LONG),
            partition_paths,
        )

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports upserts and deletes by key, writing only the affected rows.

    Reads resolve each key to the latest version that contains it. A snapshot is written every
    ``snapshot_every`` versions to limit how many versions a read must merge. If ``sorted_by`` is set, all files
    are sorted by those columns so that filters on them benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    snapshot_every: int = 32
    sorted_by: Sequence[str] = ()

    @property
    def _changes(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.path}/changes",
            extend_schema(self.schema, is_removed=BOOLEAN),
        )

    @property
    def _snapshots(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/snapshots", self._changes.schema)

    def exists(self) -> bool:
        return bool(self._changes.versions())

    def commit(
        self, df: DataFrame, version: int | None = None, removed: Column | bool = False
    ) -> None:
        """Atomically upsert ``df``, writing rows for which ``removed`` is true as tombstones.

        If a key has multiple rows, those not marked as removed are retained. Streaming jobs pass their batch ID
        as ``version``, which otherwise defaults to the next available number.
        """
        prior_versions = self._changes.versions(before=version)
        if len(self._layers(version)[1]) >= self.snapshot_every:
            snapshot = self.read_with_removed(before=version)
            self._snapshots.write(
                snapshot.orderBy(*self.sorted_by) if self.sorted_by else snapshot,
                prior_versions[-1],
            )
        if version is None:
            version = prior_versions[-1] + 1 if prior_versions else 0
        df = df.withColumn("is_removed", F.lit(removed))
        self._changes.write(
            df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df, version
        )

    def reconcile(
        self, source_df: DataFrame, target_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows in ``target_df`` with ``source_df`` (one row per key), writing only the diff."""
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        source = source_df.select(
            F.struct(*self.key).alias("key"), values.alias("wanted")
        )
        target = target_df.select(
            F.struct(*self.key).alias("key"), values.alias("stored")
        )
        diff = source.join(target, "key", "full").where(
            ~F.col("wanted").eqNullSafe(F.col("stored"))
        )
        changes = diff.withColumn("row", F.coalesce("wanted", "stored")).select(
            "key.*", "row.*", "wanted"
        )
        self.commit(changes, version, removed=F.col("wanted").isNull())

    def read(self, before: int | None = None, among: Keys | None = None) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``.

        The ``among`` key filter is applied to both the base and the changes before versions are resolved.
        """
        return (
            self.read_with_removed(before, among)
            .where(~F.col("is_removed"))
            .drop("is_removed")
        )

    def read_with_removed(
        self, before: int | None = None, among: Keys | None = None
    ) -> DataFrame:
        """Like ``read``, but include the tombstones of deleted keys, flagged by ``is_removed``."""
        snapshot_versions, change_versions = self._layers(before)
        if snapshot_versions:
            base = self._snapshots.read_versions(snapshot_versions)
        else:
            base = self._changes.read_versions(change_versions[:1])
            change_versions = change_versions[1:]
        if not change_versions:
            return _filter_by_keys(base, among).drop("version")
        changes = self._changes.read_versions(change_versions)
        if among is not None:
            return self._newest(_filter_by_keys(base.unionByName(changes), among))
        # The base is much larger than the changes, so anti-join it on the changed keys instead of ranking it.
        unchanged = skew_join(
            base, changes.select(*self.key), self.key, "anti", nulls_match=True
        )
        return unchanged.drop("version").unionByName(self._newest(changes))

    def read_in_place(self) -> DataFrame:
        """Like ``read``, but optimized for insert-heavy tables. Only rows with duplicate keys are shuffled."""
        snapshot_versions, change_versions = self._layers(None)
        df = self._snapshots.read_versions(snapshot_versions).unionByName(
            self._changes.read_versions(change_versions)
        )
        duplicate_filter = Sieve.of_repeated(df, self.key)
        unique = duplicate_filter.others(df, self.key)
        latest = self._newest(duplicate_filter.candidates(df, self.key))
        return (
            unique.drop("version")
            .unionByName(latest)
            .where(~F.col("is_removed"))
            .drop("is_removed")
        )

    def changes(self, version: int | None = None) -> DataFrame:
        """Read the change log for one version or all versions, including ``is_removed`` and ``version``."""
        return self._changes.read_versions(
            self._changes.versions() if version is None else [version]
        )

    def superseded(self) -> list[str]:
        """List the directories superseded by a snapshot, for a retention job to delete. Nothing is deleted here.

        Excludes the latest version, so that numbering can continue, and everything needed to replay its commit.
        """
        latest_version = max(self._changes.versions(), default=0)
        *older_snapshots, current_snapshot = self._snapshots.versions(
            before=latest_version
        ) or [-1]
        return [
            *map(self._snapshots.folder, older_snapshots),
            *map(self._changes.folder, self._changes.versions(current_snapshot + 1)),
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_ranked_per_group(df, self.key, [F.desc("version")], 1).drop(
            "version", "rank"
        )

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions committed after it."""
        snapshot_versions = self._snapshots.versions(before)[-1:]
        return snapshot_versions, [
            version
            for version in self._changes.versions(before)
            if version > max(snapshot_versions, default=-1)
        ]


def _filter_by_keys(df: DataFrame, among: Keys | None) -> DataFrame:
    if isinstance(among, Column):
        return df.where(among)
    return (
        df
        if among is None
        else skew_join(df, among.distinct(), among.columns, "semi", nulls_match=True)
    )
