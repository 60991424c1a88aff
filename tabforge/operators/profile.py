"""Profiling: schema tables, summaries, quantiles, histograms and value counts.

Every profile is computed as a distributed aggregate; only one-row or
per-column statistics (a handful of numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.bins import equal_width_bin
from tabforge.operators.relational import global_positions, one_row
from tabforge.session import checkpoint_root

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def _present(df: DataFrame, c: str) -> Column:
    """The value of ``c`` with NaN (for floating columns) read as NULL."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, FLOATING):
        return F.when(~F.isnan(col), col)
    return col


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and count of present values of each column.

    One aggregate counts every column at once; the result is a small table
    with one row per column.
    """
    counts = one_row(df.agg(*[F.count(_present(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]))
    rows = [(i + 1, f.name, f.dataType.simpleString(), counts[f"c{i}"]) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, non_missing bigint"
    return df.sparkSession.createDataFrame(rows, schema)


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Typed summary per column: count, mean, sample stddev, min and max.

    Numeric columns get numeric statistics as doubles; string columns get
    code-point minimum and maximum as text.  Unlike ``DataFrame.describe``
    the result is typed and NaN is not counted as a value.
    """
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        v = _present(df, c)
        aggs.append(F.count(v).alias(f"n{i}"))
        if isinstance(dt, NUMERIC):
            d = v.cast("double")
            aggs += [F.avg(d).alias(f"m{i}"), F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
        elif isinstance(dt, T.StringType):
            aggs += [F.min(v).alias(f"tlo{i}"), F.max(v).alias(f"thi{i}")]
    r = one_row(df.agg(*aggs))
    rows = []
    for i, c in enumerate(cols):
        n = r[f"n{i}"]
        rows.append((c, n, r.get(f"m{i}"), r.get(f"s{i}") if n and n >= 2 else None,
                     r.get(f"lo{i}"), r.get(f"hi{i}"), r.get(f"tlo{i}"), r.get(f"thi{i}")))
    schema = ("column_name string, count bigint, mean double, stddev double, min_value double, "
              "max_value double, text_min string, text_max string")
    return df.sparkSession.createDataFrame(rows, schema)


def melt_numeric(df: DataFrame, cols: Sequence[str], key: str = "column_name", value: str = "value") -> DataFrame:
    """Long form (column name, value as double) of the present values of ``cols``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(key), _present(df, c).cast("double").alias(value)) for c in cols
    ])).alias("_kv")).select(f"_kv.{key}", f"_kv.{value}")
    return long.where(F.col(value).isNotNull())


def _group_starts(long: DataFrame, group: str) -> DataFrame:
    """Per group: its row count ``_n`` and the number of rows in earlier groups ``_start``.

    One row per group, so the unpartitioned running sum runs over a table
    as small as the number of groups.  Callers group by a key with few
    values (the name of a profiled column), which also bounds the
    per-group tables that the quantile helpers broadcast.
    """
    sizes = long.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )


def ranked_values(long: DataFrame, group: str, value: str) -> DataFrame:
    """Each distinct (group, value) with the first and last 1-based position of its rows in that order.

    Equal values are counted before anything is sorted, so a value that
    fills half a column is one row here.  The distinct values are
    range-partitioned once (a checkpoint, since range bounds are drawn anew
    by every job) and numbered by running sums within and across partitions.
    """
    spark = long.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (long.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(n, group, value)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    inner = Window.partitionBy("_pid").orderBy(group, value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid").agg(F.sum("_c").alias("_all")).select(
        "_pid", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"))
    last = F.col("_before") + F.col("_upto")
    return (ranged.withColumn("_upto", F.sum("_c").over(inner)).join(F.broadcast(offsets), "_pid")
            .select(group, value, (last - F.col("_c") + 1).alias("_first"), last.alias("_last")))


def exact_lower_quantiles(long: DataFrame, group: str, value: str, parts: int) -> DataFrame:
    """The ``parts - 1`` values that cut each group into ``parts`` equal shares: (group, ``part``, ``quantile``).

    Cut ``i`` is the smallest value with at least ``i / parts`` of the
    group's values at or below it (``percentile_disc``), so it always occurs
    in the data.
    """
    cuts = _group_starts(long, group).withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
    targets = cuts.select(group, "part", F.expr(f"_start + (_n * part + {parts - 1}) div {parts}").alias("_pos"))
    return (ranked_values(long, group, value).join(F.broadcast(targets), group)
            .where(F.col("_pos").between(F.col("_first"), F.col("_last")))
            .select(group, "part", F.col(value).alias("quantile")))


def exact_lower_medians(long: DataFrame, group: str, value: str) -> DataFrame:
    """Lower median of ``value`` per group: the value at 1-based rank ``ceil(n / 2)``."""
    return exact_lower_quantiles(long, group, value, 2).select(group, F.col("quantile").alias("median"))


def exact_quantiles(long: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles (at 0-based position ``(n - 1) * q``) per group, exactly.

    Only the distinct values around the needed positions are kept (see
    ``ranked_values``), so memory per task stays bounded however large a
    group or a single value is.
    """
    starts = _group_starts(long, group)
    wanted = []
    for i, q in enumerate(qs):
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")))
    targets = starts.select(group, "_n", "_start", F.explode(F.array(*wanted)).alias("_t")).select(
        group, "_n", "_start", "_t.qi", "_t.q",
        (F.col("_t.q") * (F.col("_n") - 1)).alias("_at"),
    ).select("*", F.floor("_at").cast("bigint").alias("_lo"), (F.col("_at") - F.floor("_at")).alias("_frac"))
    picks = targets.select(group, "qi", "_frac", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), (F.col("_start") + F.col("_lo") + 1).alias("pos")),
        F.struct(F.lit(1).alias("side"), (F.col("_start") + F.least(F.col("_lo") + 1, F.col("_n") - 1) + 1).alias("pos")),
    )).alias("_p")).select(group, "qi", "_frac", "_p.side", "_p.pos")
    hits = (ranked_values(long, group, value).withColumnRenamed(value, "_v").join(F.broadcast(picks), group)
            .where(F.col("pos").between(F.col("_first"), F.col("_last"))))
    return hits.groupBy(group, "qi").agg(
        (F.first(F.when(F.col("side") == 0, F.col("_v")), ignorenulls=True)
         + F.first("_frac") * (F.first(F.when(F.col("side") == 1, F.col("_v")), ignorenulls=True)
                               - F.first(F.when(F.col("side") == 0, F.col("_v")), ignorenulls=True))).alias("quantile")
    )


def describe_with_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated p25 / p50 / p75 and max per numeric column."""
    long = melt_numeric(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").pivot("qi", [0, 1, 2]).agg(F.first("quantile"))
    wide = wide.toDF("column_name", "p25", "p50", "p75")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(stats, "column_name", "left").join(wide, "column_name", "left")
        .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
                "p25", "p50", "p75", "max")
    )


def _bounds(df: DataFrame, cols: Sequence[str]) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        v = _present(df, c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    return one_row(df.agg(*aggs))


def column_histograms(df: DataFrame, cols: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column, empty bins included.

    One aggregate finds every column's range; a second pass bins all
    columns at once and counts with a partial aggregate.
    """
    spark = df.sparkSession
    b = _bounds(df, cols)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 equal_width_bin(_present(df, c).cast("double"), F.lit(b[f"lo{i}"]).cast("double"),
                                 F.lit(b[f"hi{i}"]).cast("double"), n_bins).alias("bin"))
        for i, c in enumerate(cols)
    ])).alias("_b")).select("_b.column_name", "_b.bin").where(F.col("bin").isNotNull())
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = []
    for i, c in enumerate(cols):
        lo, hi = b[f"lo{i}"], b[f"hi{i}"]
        if lo is None:
            continue
        w = (hi - lo) / n_bins
        grid += [(c, k, lo + k * w, lo + (k + 1) * w) for k in range(n_bins)]
    frame = spark.createDataFrame(grid, "column_name string, bin int, lower double, upper double")
    return (
        frame.join(F.broadcast(counts), ["column_name", "bin"], "left")
        .select("column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def pairwise_bins(df: DataFrame, cols: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Joint bin counts of every column pair (x before y), cells with at least one row.

    Each row is binned once and emits one record per pair; the grouped
    count is partially aggregated before the shuffle, so shuffle volume is
    bounded by partitions times grid cells, not by rows.
    """
    b = _bounds(df, cols)
    binned = df.select(*[
        equal_width_bin(_present(df, c).cast("double"), F.lit(b[f"lo{i}"]).cast("double"),
                        F.lit(b[f"hi{i}"]).cast("double"), n_bins).alias(f"_b{i}")
        for i, c in enumerate(cols)
    ])
    pairs = [F.struct(F.lit(cols[i]).alias("x_column"), F.lit(cols[j]).alias("y_column"),
                      F.col(f"_b{i}").alias("x_bin"), F.col(f"_b{j}").alias("y_bin"))
             for i, j in combinations(range(len(cols)), 2)]
    long = binned.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    return (
        long.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x_column", "y_column", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count of each present value with its rank (largest count first, ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return global_positions(counts, [F.col("count").desc(), F.col(col).asc()], name="rank").withColumn(
        "rank", F.col("rank").cast("int")
    ).select(col, "count", "rank")
