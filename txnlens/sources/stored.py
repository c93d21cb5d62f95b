"""Parquet tables versioned by numbered commits, for jobs that need idempotent writes.

Each commit is a directory, ``commit=<number>``, and becomes visible only once it is marked
complete. Rewriting a completed commit is a no-op, and a partial commit is overwritten, so an
interrupted job can safely be rerun. Committed files are never deleted. Each table supports a
single writer at a time.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlens.sources import files
from txnlens.sources.scratch import create_literal_df, materialize

# Spark session config key for the target number of rows per ``KeyedTable`` partition.
ROWS_PER_PARTITION_SETTING = "spark.txnlens.partRows"
DEFAULT_ROWS_PER_PARTITION = 4_000_000
MANIFEST_FILENAME = "_manifest.json"

_COMMIT = "_commit"
_DELETED = "_deleted"
_PART = "_part"

Manifest = dict[str, Any]
# Filters on key columns only, so all versions of a row are kept or dropped together.
KeyFilter = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table. ``schema`` is used for reads before the first commit."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def has(self, commit: int) -> bool:
        """Return whether the commit is complete."""
        return files.is_committed(self.spark, f"{self.path}/commit={commit}")

    def append(self, df: DataFrame, commit: int) -> None:
        """Append ``df`` as the given commit, unless that commit is already complete."""
        if not self.has(commit):
            df.write.mode("overwrite").parquet(f"{self.path}/commit={commit}")

    def read(self) -> DataFrame:
        """Read the rows from all completed commits."""
        if commit_dirs := files.list_committed_folders(self.spark, self.path):
            return self.spark.read.parquet(
                *[f"{self.path}/{name}" for name in commit_dirs]
            )
        return _create_empty_df(self.spark, self.path, self.schema)


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Rows are partitioned by the integer expression ``part`` if given, otherwise by a hash of
    ``part_keys`` (all keys by default). The number of hash buckets at least doubles when the table
    outgrows them. A commit adds a *layer* (a directory of changed rows) to each affected partition,
    and compacts a partition's newest layers once it has ``max_layers``. The commit's manifest lists
    the active layers. A batch therefore reads a bounded number of directories per partition,
    regardless of the length of the commit history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        *,
        part: Column | None = None,
        part_keys: Sequence[str] | None = None,
        max_layers: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self._part = part
        self._part_keys = part_keys or keys
        self._max_layers = max_layers

    def has(self, commit: int) -> bool:
        """Return whether the commit is complete."""
        return self._manifest(commit) is not None

    def latest(self) -> int | None:
        """Return the latest completed commit number, or None if there is none."""
        recent_commits = files.read_json(self.spark, f"{self.path}/latest.json")
        if recent_commits is None:
            commit_dirs = files.list_committed_folders(self.spark, self.path)
            recent_commits = sorted(
                int(name.removeprefix("commit=")) for name in commit_dirs
            )
        return next(
            (commit for commit in reversed(recent_commits) if self.has(commit)), None
        )

    def read(
        self,
        as_of: float = math.inf,
        parts: Iterable[int] | None = None,
        keep: KeyFilter | None = None,
    ) -> DataFrame:
        """Read the snapshot at commit ``as_of``, optionally limited to the partitions in ``parts``.

        The ``keep`` filter is applied before the shuffle that deduplicates row versions.
        """
        if (manifest := self._as_of(as_of)) is None:
            return _create_empty_df(self.spark, self.path, self.schema)
        layers = manifest["layers"]
        partitions = layers if parts is None else layers.keys() & set(map(str, parts))
        latest_df = self._newest(
            manifest, {part: layers[part] for part in partitions}, keep=keep
        )
        return latest_df.where(~F.col(_DELETED)).drop(_COMMIT, _DELETED)

    def read_near(
        self, keys_df: DataFrame, as_of: float = math.inf, keep: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions by the partition keys in ``keys_df``.

        ``keys_df`` should be materialized. Pruning is skipped if there is at most one partition.
        """
        manifest = self._as_of(as_of)
        if manifest is None or len(manifest["layers"]) <= 1:
            return self.read(as_of, keep=keep)
        partition_rows = (
            keys_df.select(self._part_of(manifest["buckets"])).distinct().collect()
        )
        return self.read(as_of, [part for (part,) in partition_rows], keep)

    def changed_keys(self, after: int, as_of: int) -> DataFrame:
        """Return the distinct keys upserted or deleted in the commit range ``(after, as_of]``."""
        layer_ids, end_manifest = [], self._as_of(as_of)
        manifest = end_manifest
        while manifest and (commit := manifest["commit"]) > after:
            parts = [
                part
                for part, layers in manifest["layers"].items()
                if layers[-1][0] == commit
            ]
            layer_ids += [(part, commit) for part in parts]
            manifest = self._manifest(manifest["previous"])
        changes_df = self._load(end_manifest, layer_ids).where(F.col(_COMMIT) > after)
        return changes_df.select(self.keys).distinct()

    def start(self, df: DataFrame, commit: int) -> None:
        """Write ``df`` (one row per key) as the initial commit, unless a commit already exists.

        Unlike ``upsert``, this does not materialize its input. ``df`` is counted and then shuffled
        directly into evenly sized files, so it should be derived from a stored table.
        """
        if self.latest() is not None:
            return
        initial_df = df.withColumns(
            {_COMMIT: F.lit(commit).cast("bigint"), _DELETED: F.lit(False)}
        )
        manifest = {"buckets": self._buckets_for(df.count(), 1), "layers": {}}
        manifest |= {
            "commit": commit,
            "previous": None,
            "schema": initial_df.schema.jsonValue(),
        }
        self._commit(
            manifest,
            initial_df if self._is_parted(manifest) else initial_df.hint("rebalance"),
        )

    def upsert(
        self, df: DataFrame, commit: int, deleted_when: str | None = None
    ) -> None:
        """Upsert ``df`` (one row per key). ``commit`` must exceed all earlier commit numbers.

        ``deleted_when`` names a boolean column that marks keys to delete instead of upsert. The
        column itself is not stored.
        """
        if self.has(commit):
            return
        previous = self.latest()
        manifest = self._manifest(previous) or {"buckets": 1, "layers": {}}
        is_deleted = F.col(deleted_when) if deleted_when else F.lit(False)
        changes_df = df.withColumns(
            {_COMMIT: F.lit(commit).cast("bigint"), _DELETED: is_deleted}
        )
        changes_df = materialize(changes_df.drop(deleted_when or ""), "changes")
        manifest |= {
            "commit": commit,
            "previous": previous,
            "schema": changes_df.schema.jsonValue(),
        }
        to_compact = self._take_layers_to_merge(manifest, changes_df)
        self._commit(
            manifest,
            (
                self._newest(manifest, to_compact, changes_df)
                if to_compact
                else changes_df
            ),
        )

    def _commit(self, manifest: Manifest, df: DataFrame) -> None:
        commit = manifest["commit"]
        previous = manifest["previous"]
        partitioned_df = df.withColumn(_PART, self._part_of(manifest["buckets"]))
        if self._is_parted(manifest):
            partitioned_df = partitioned_df.hint("rebalance", _PART)
        commit_dir = f"{self.path}/commit={commit}"
        recent_commits = [commit] if previous is None else [previous, commit]
        files.write_json(self.spark, f"{self.path}/latest.json", recent_commits)
        partitioned_df.write.mode("overwrite").partitionBy(_PART).parquet(commit_dir)
        written_df = self.spark.read.schema(partitioned_df.schema).parquet(commit_dir)
        for part, row_count in written_df.groupBy(_PART).count().collect():
            manifest["layers"].setdefault(str(part), []).append([commit, row_count])
        files.write_json(self.spark, f"{commit_dir}/{MANIFEST_FILENAME}", manifest)

    def _take_layers_to_merge(
        self, manifest: Manifest, changes_df: DataFrame
    ) -> dict[str, list]:
        """Remove the layers to compact with ``changes_df`` from the manifest and return them."""
        layers_by_part = manifest["layers"]
        change_counts = dict(
            changes_df.groupBy(self._part_of(manifest["buckets"])).count().collect()
        )
        total_rows = sum(change_counts.values()) + sum(
            n for layers in layers_by_part.values() for _, n in layers
        )
        if (
            num_buckets := self._buckets_for(total_rows, manifest["buckets"])
        ) != manifest["buckets"]:
            manifest |= {"buckets": num_buckets, "layers": {}}
            return layers_by_part
        to_compact = {}
        for part, row_count in (
            (str(part), row_count) for part, row_count in change_counts.items()
        ):
            if len(layers := layers_by_part.get(part, [])) >= self._max_layers:
                # Defer rewriting a large older layer until the newer ones total half its size.
                while layers and (
                    part not in to_compact or layers[-1][1] <= 2 * row_count
                ):
                    row_count += layers[-1][1]
                    to_compact.setdefault(part, []).insert(0, layers.pop())
        return to_compact

    def _buckets_for(self, row_count: int, num_buckets: int) -> int:
        """Return ``num_buckets``, increased if hash buckets average over twice the target size."""
        target_rows = int(
            self.spark.conf.get(
                ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION)
            )
        )
        needs_rebucketing = (
            self._part is None and row_count > 2 * target_rows * num_buckets
        )
        return math.ceil(row_count / target_rows) if needs_rebucketing else num_buckets

    def _is_parted(self, manifest: Manifest) -> bool:
        return self._part is not None or manifest["buckets"] > 1

    def _part_of(self, num_buckets: int) -> Column:
        # Cast to string so a key hashes to the same partition regardless of its integer type.
        key_hash = F.xxhash64(*[F.col(key).cast("string") for key in self._part_keys])
        return (
            F.pmod(key_hash, F.lit(num_buckets)) if self._part is None else self._part
        )

    def _manifest(self, commit: int | None) -> Manifest | None:
        return files.read_json(
            self.spark, f"{self.path}/commit={commit}/{MANIFEST_FILENAME}"
        )

    def _as_of(self, as_of: float) -> Manifest | None:
        manifest = self._manifest(self.latest())
        while manifest and manifest["commit"] > as_of:
            manifest = self._manifest(manifest["previous"])
        return manifest

    def _load(
        self, manifest: Manifest, layer_ids: Sequence[tuple[str, int]]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.path}/commit={commit}/{_PART}={part}" for part, commit in layer_ids
        ]
        reader = self.spark.read.schema(schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _newest(
        self,
        manifest: Manifest,
        layers_by_part: dict[str, list],
        changes_df: DataFrame | None = None,
        keep: KeyFilter | None = None,
    ) -> DataFrame:
        """Return each key's latest version in the given layers and changes, including tombstones."""
        base_df = self._load(
            manifest, [(part, layers[0][0]) for part, layers in layers_by_part.items()]
        )
        base_df = keep(base_df) if keep else base_df
        delta_ids = [
            (part, commit)
            for part, layers in layers_by_part.items()
            for commit, _ in layers[1:]
        ]
        if not delta_ids and changes_df is None:
            return base_df
        delta_df = self._load(manifest, delta_ids)
        delta_df = delta_df if changes_df is None else delta_df.unionByName(changes_df)
        delta_df = keep(delta_df) if keep else delta_df
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_COMMIT))
        )
        latest_df = (
            delta_df.withColumn("_age", row_num).where(F.col("_age") == 1).drop("_age")
        )
        return latest_df.unionByName(base_df.join(delta_df, self.keys, "left_anti"))


def _create_empty_df(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    if schema is None:
        raise FileNotFoundError(f"Nothing has been committed to {path}")
    return create_literal_df(spark, [], schema)
