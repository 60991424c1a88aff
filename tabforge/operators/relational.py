"""Relational building blocks shared by the queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import checkpoint_root

# Largest statistics table that is brought to the driver and broadcast; a
# larger one is joined with a shuffle instead.
MAX_BROADCAST_ROWS = 100_000


def clean_name(name: str) -> str:
    """Trim a column name (and a leading byte-order mark) and turn inner spaces into '_'."""
    return name.lstrip("﻿").strip().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name in one projection.

    Raises ValueError when two cleaned names collide, before any data is read.
    """
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def select_by_position(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Columns at 0-based positions ``start`` up to ``stop`` (exclusive), in table order."""
    return df.select(*df.columns[start:stop])


def attach_small(df: DataFrame, stats: DataFrame, keys: Sequence[str], max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join a per-key statistics table onto ``df``.

    The statistics table is read with a row bound: when it has at most
    ``max_rows`` rows it is broadcast, so a hot key cannot skew the join and
    the large side is not shuffled.  Otherwise both sides are shuffled on
    the keys (AQE splits skewed partitions).  NULL keys never match, so
    rows with a NULL key get NULL statistics.
    """
    spark = df.sparkSession
    rows = stats.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        small = spark.createDataFrame(rows, stats.schema) if rows else spark.createDataFrame([], stats.schema)
        return df.join(F.broadcast(small), list(keys), "left")
    return df.join(stats, list(keys), "left")


def one_row(df: DataFrame) -> dict:
    """The single row of a global aggregate as a dict (a bounded collect)."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()


def latest_per_key(df: DataFrame, key: str, order: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order``.

    Rows tied on (key, order) are ranked by ``tie_break`` (descending), so
    the choice is deterministic whatever the input order; when ties are
    copies any of them is the answer.  A ``row_number() = 1`` filter lets
    Spark insert a partial per-key limit before the shuffle, so repeated
    deliveries are cut map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last(),
                                        *[F.col(c).desc_nulls_last() for c in tie_break])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def global_positions(df: DataFrame, order: Sequence[Column], n_partitions: int | None = None,
                     name: str = "position") -> DataFrame:
    """Append the 1-based position of each row in a total order, without a single-task sort.

    Rows are range-partitioned on the full sort key (so even a hot leading
    value is spread over partitions), sorted within partitions, and numbered
    locally.  A small table of per-partition row counts (one row per
    partition) gives each partition its offset and is broadcast back.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A range exchange draws its bounds from a fresh sample in every job
    # that runs it, so two reads of the same plan can split rows at
    # different points.  The partitioned, locally numbered rows are
    # therefore written once (a reliable checkpoint in the shared folder,
    # which also survives lost executors), and the counts and the numbering
    # both read those stored partition ids.
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local_index + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )
