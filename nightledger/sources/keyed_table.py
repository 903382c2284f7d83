"""A Parquet table that supports upserts by key, for merges and streaming sinks."""

import json
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from nightledger import folders, scaling
from nightledger.operators.rows import first_per_key, union_all
from nightledger.scaling import (
    broadcast_if_small,
    materialize,
    repartition_for_sort,
    estimate_sort_partitions,
)
from nightledger.sources.tables import create_summary_df

_MARKER, _LAYOUT = "_COMMITTED", "_LAYOUT"
_VERSION, _BUCKET = "_version", "key_bucket"
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_MAX_BUCKETS = 1 << 14


class KeyedTable:
    """A merge-on-read table consisting of a snapshot and subsequent change sets, each in its own directory.

    A change set holds the new rows for the upserted keys, and every commit is hash-partitioned by key. A merge
    therefore writes only changed rows, reads only the buckets containing its keys, and never shuffles unaffected
    rows. Committed files are immutable and a commit is visible only once its marker file exists, so an interrupted
    write leaves the previous state readable. Every commit has a label, an idempotency key that lets a restarted job
    skip completed work.

    Args:
        spark: the Spark session.
        path: the table's root directory.
        keys: the upsert key columns, compared with null-safe equality. A key may have multiple rows.
        schema: the table schema. If given, a table without commits reads as empty instead of raising.
        max_change_sets: the number of change sets allowed before they are compacted into a new snapshot.
        bucket_rows: the target rows per bucket. Each commit's bucket count is a power of two based on its size.
        bucket_by: the key columns to bucket a new table by; defaults to all keys. The rows for one value must fit in
            a single task's sort. Co-locating a property's daily rows greatly improves shuffle and file compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        max_change_sets: int = 16,
        bucket_rows: int = 250_000,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self.keys = list(keys)
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._max_change_sets = max_change_sets
        self._bucket_rows = bucket_rows
        self._wanted_bucket_by = list(bucket_by or keys)

    @cached_property
    def _bucket_by(self) -> list[str]:
        commits = self._commits()
        return (
            self._layout(commits[0]).get("bucket_by", self.keys)
            if commits
            else self._wanted_bucket_by
        )

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, or the schema of the first commit if none was declared."""
        if self._declared is not None:
            return self._declared
        if not (commits := self._commits()):
            raise FileNotFoundError(f"Nothing has been committed to {self._path}")
        return StructType.fromJson(self._layout(commits[0])["schema"])

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [_commit_label(name) for name in self._commits()]

    def arrange(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition by bucket for a commit of ``n_rows``. Rows can then be expanded without another shuffle."""
        n_buckets = self._n_buckets(n_rows)
        return df.repartitionById(n_buckets, self._bucket(n_buckets).cast("int"))

    def commit(
        self,
        df: DataFrame,
        label: str,
        n_rows: int | None = None,
        is_arranged: bool = False,
    ) -> bool:
        """Upsert ``df``, replacing all rows for its keys. Returns False without writing if ``label`` already exists.

        Passing ``n_rows``, which may be an estimate, avoids checkpointing ``df`` to count it. If ``df`` comes from
        :meth:`arrange` with the same ``n_rows``, set ``is_arranged`` to skip the shuffle as well.
        """
        commits = self._commits()
        if label in map(_commit_label, commits):
            return False
        commit_type = _CHANGES if commits else _SNAPSHOT
        if len(_active_commits(commits)) > self._max_change_sets:
            df = materialize(df)
            commit_type = _SNAPSHOT
            df = self._matching(
                self.read(), self._keys_of(df), "left_anti"
            ).unionByName(df)
            n_rows, is_arranged = None, False
        version = _version(commits[-1]) + 1 if commits else 0
        commit_dir = f"{self._path}/{version:09d}-{commit_type}-{label}"
        if n_rows is None:
            df = materialize(df)
            n_rows = df.count()
        n_buckets = self._n_buckets(n_rows)
        bucketed_df = df.withColumn(_BUCKET, self._bucket(n_buckets))
        bucketed_df = (
            bucketed_df.hint("rebalance", _BUCKET)
            if n_buckets > 1 and not is_arranged
            else bucketed_df
        )
        bucketed_df.write.parquet(commit_dir, "overwrite", partitionBy=_BUCKET)
        layout = {
            "n_buckets": n_buckets,
            "bucket_by": self._bucket_by,
            "schema": df.schema.jsonValue(),
        }
        folders.write_text(self._spark, f"{commit_dir}/{_LAYOUT}", json.dumps(layout))
        folders.create_marker(self._spark, f"{commit_dir}/{_MARKER}")
        return True

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        snapshot_df, *change_sets = [
            self._scan(name) for name in _active_commits(self._commits())
        ] or [self._no_rows()]
        if not change_sets:
            return snapshot_df.drop(_VERSION)
        changes_df = union_all(change_sets)
        if (
            self._bucket_by != self.keys
            and changes_df.count() > scaling.BROADCAST_ROW_LIMIT
        ):
            versions_df = snapshot_df.unionByName(changes_df)
            is_latest = col(_VERSION) == F.max(_VERSION).over(
                Window.partitionBy(self.keys)
            )
            flagged_df = repartition_for_sort(
                versions_df, estimate_sort_partitions(versions_df), *self._bucket_by
            ).withColumn("_is_newest", is_latest)
            return flagged_df.filter("_is_newest").drop(_VERSION, "_is_newest")
        max_versions_df = materialize(
            changes_df.groupBy(self.keys).agg(F.max(_VERSION).alias(_VERSION))
        )
        unchanged_df = self._matching(
            snapshot_df, max_versions_df.drop(_VERSION), "left_anti"
        )
        upserted_df = (
            self._matching(changes_df, max_versions_df, "left_semi")
            if len(change_sets) > 1
            else changes_df
        )
        return unchanged_df.unionByName(upserted_df).drop(_VERSION)

    def versions_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the keys in ``df``, including superseded ones. Only their buckets are read."""
        bucket_counts = {
            name: self._layout(name)["n_buckets"]
            for name in _active_commits(self._commits())
        }
        if not bucket_counts:
            return self._no_rows()
        bucket_ids = (
            df.select(self._bucket(max(bucket_counts.values()))).distinct().collect()
        )
        scans = (
            self._scan(name, {bucket % count for (bucket,) in bucket_ids})
            for name, count in bucket_counts.items()
        )
        return self._matching(union_all(scans), df.select(self.keys), "left_semi")

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the current row for each key in ``df``. Assumes the table has one row per key."""
        return materialize(
            first_per_key(self.versions_of(df), self.keys, [desc(_VERSION)]).drop(
                _VERSION
            )
        )

    def newer_rows(
        self, incoming_df: DataFrame, version_cols: Sequence[str]
    ) -> DataFrame:
        """Return the latest incoming row per key by ``version_cols``, unless an equal or later version is stored."""
        latest_df = materialize(
            first_per_key(incoming_df, self.keys, [desc(name) for name in version_cols])
        )
        stored_df = (
            self.versions_of(latest_df)
            .select(*self.keys, *version_cols)
            .distinct()
            .withColumn("_is_stored", lit(True))
        )
        sort_order = [*map(desc, version_cols), desc_nulls_last("_is_stored")]
        deduplicated_df = first_per_key(
            union_all([latest_df, stored_df]), self.keys, sort_order
        )
        return deduplicated_df.filter("_is_stored IS NULL").drop("_is_stored")

    def _commits(self) -> list[str]:
        return folders.list_subdirs_with_marker(self._spark, self._path, _MARKER)

    def _layout(self, commit: str) -> dict:
        return json.loads(
            folders.read_text(self._spark, f"{self._path}/{commit}/{_LAYOUT}")
        )

    def _n_buckets(self, n_rows: int) -> int:
        return min(1 << (n_rows // self._bucket_rows).bit_length(), _MAX_BUCKETS)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self._bucket_by)),
            lit(n_buckets),
        )

    def _scan(self, commit: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a commit, optionally pruned to ``buckets``, and add its version as a column."""
        df = self._spark.read.schema(self._schema_with(_BUCKET)).parquet(
            f"{self._path}/{commit}"
        )
        if buckets is not None:
            df = df.filter(f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")
        return df.drop(_BUCKET).withColumn(_VERSION, lit(_version(commit)))

    def _no_rows(self) -> DataFrame:
        return create_summary_df(self._spark, [], self._schema_with(_VERSION))

    def _schema_with(self, column_name: str) -> StructType:
        return StructType(list(self.schema)).add(column_name, "integer")

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return materialize(df.select(self.keys).distinct())

    @staticmethod
    def _matching(stored_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
        ]
        keys_df = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
        return stored_df.join(
            broadcast_if_small(keys_df, keys_df.count()), join_conditions, how
        )


def _version(commit: str) -> int:
    return int(commit.split("-")[0])


def _commit_label(commit: str) -> str:
    return commit.split("-", 2)[2]


def _active_commits(commits: list[str]) -> list[str]:
    """Return the latest snapshot and the change sets committed after it."""
    snapshot_indices = [
        index for index, name in enumerate(commits) if name.split("-")[1] == _SNAPSHOT
    ]
    return commits[snapshot_indices[-1] :] if snapshot_indices else []
