"""Helpers for checkpointing, repartitioning, broadcast joins and salted joins."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from nightledger.folders import get_shared_dir

# Maximum row count for broadcasting a lookup table (tens of megabytes).
BROADCAST_ROW_LIMIT = 300_000
# Number of daily rows that one task can sort in a few hundred megabytes of memory.
DAYS_PER_TASK = 1_000_000
_NUM_SALT_BUCKETS = 256
_MIN_PARTITIONS = 16


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_if_needed(
    df: DataFrame, *cols: str, n_pieces: int | None = None
) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input has only a few partitions.

    Rows with the same values in ``cols`` stay together. ``n_pieces`` is the estimated partition count and defaults to
    the number of input files; large inputs have many files and skip the shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_pieces = len(df.inputFiles()) if n_pieces is None else n_pieces
    return (
        df.repartition(n_cores, *cols)
        if 0 < n_pieces < min(n_cores, _MIN_PARTITIONS)
        else df
    )


def estimate_sort_partitions(df: DataFrame, days_per_row: int = 1) -> int | None:
    """Return the partition count needed to sort the daily rows, or None if the session's shuffle setting is enough.

    Triggers a count. Spark coalesces small shuffle partitions but does not split large ones, so with a fixed partition
    count, memory per task grows with the table.
    """
    n_tasks = ceil(df.count() * days_per_row / DAYS_PER_TASK)
    return (
        n_tasks
        if n_tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def repartition_for_sort(
    df: DataFrame, n_tasks: int | None, *cols: Column | str
) -> DataFrame:
    """Repartition by ``cols``, using the partition count from :func:`estimate_sort_partitions` if there is one."""
    return df.repartition(n_tasks, *cols) if n_tasks else df.repartition(*cols)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that this DataFrame is not broadcast.

    Spark estimates table size from file size, and daily rows compress to about a byte each. Without the hint it
    would broadcast tens of millions of rows.
    """
    return df.hint("merge")


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is within the broadcast limit, and a sort-merge join otherwise."""
    return (
        broadcast(lookup)
        if n_rows <= BROADCAST_ROW_LIMIT
        else disable_broadcast(lookup)
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has few rows per key.

    The lookup is counted and broadcast if small. Otherwise the join keys are salted with a hash of ``salt_by``, and
    lookup rows are replicated only for the salts that occur, so non-skewed keys need few copies.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if lookup.count() <= BROADCAST_ROW_LIMIT:
        return df.join(broadcast(lookup), keys, how)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt_by), lit(_NUM_SALT_BUCKETS)))
    salted_lookup = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(disable_broadcast(lookup), keys)
    )
    return salted_df.join(disable_broadcast(salted_lookup), [*keys, "_salt"], how).drop(
        "_salt"
    )
