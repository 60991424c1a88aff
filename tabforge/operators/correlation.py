"""Correlations of all pairs of columns, each over the rows in which both are present.

Every batch of rows adds its sums for all pairs at once by four matrix
products, so the work per row grows with the columns and not with the
pairs' aggregates.  Only one row per pair and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.recode import nan_to_null

# Sums over the rows of a pair: of either column, their squares and their product.
SUMS = ["x", "y", "xx", "yy", "xy"]
BOUNDS = ["x_min", "x_max", "y_min", "y_max"]
SCHEMA = "first int, second int, n long, " + ", ".join(f"{c} double" for c in [*SUMS, *BOUNDS])


def _bounds(values: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of column i over the rows in which column j is present, as matrices."""
    low = np.where(present, values, np.inf)
    high = np.where(present, values, -np.inf)
    size = values.shape[1]
    if present.all():
        return np.tile(low.min(0)[:, None], size), np.tile(high.max(0)[:, None], size)
    pairs = [(low[rows].min(0, initial=np.inf), high[rows].max(0, initial=-np.inf)) for rows in present.T]
    return np.stack([a for a, _ in pairs], 1), np.stack([b for _, b in pairs], 1)


def _pair_sums(batches: Iterable[pa.RecordBatch], centres: list[float]) -> Iterator[pa.RecordBatch]:
    size = len(centres)
    n, x, xx, xy = (np.zeros((size, size)) for _ in range(4))
    low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1).astype(float)
        present = ~np.isnan(values)
        centred = np.where(present, values - centres, 0.0)
        there = present.astype(float)
        n += there.T @ there
        x += centred.T @ there
        xx += (centred ** 2).T @ there
        xy += centred.T @ centred
        least, most = _bounds(values, present)
        low, high = np.minimum(low, least), np.maximum(high, most)
    i, j = np.triu_indices(size, 1)
    found = [i.astype(np.int32), j.astype(np.int32), n[i, j].astype(np.int64), x[i, j], x[j, i], xx[i, j], xx[j, i],
             xy[i, j], low[i, j], high[i, j], low[j, i], high[j, i]]
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in found],
                                     names=["first", "second", "n", *SUMS, *BOUNDS])


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``first_column, second_column, n_rows, correlation`` for every pair of ``columns``, in their order.

    NULL and NaN are missing.  The Pearson correlation is NULL for fewer
    than two rows and where either column is constant.  Values are measured
    from their column's mean, so large values with little spread lose no
    precision.  An empty table gives every pair with 0 rows.
    """
    numbers = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    centres = [m or 0.0 for m in numbers.agg(*[F.avg(c).alias(c) for c in columns]).first()]
    # A table without partitions still gives one row for each pair.
    none = df.sparkSession.createDataFrame(
        [(i, j, 0) for i in range(len(columns)) for j in range(i + 1, len(columns))], "first int, second int, n long")
    sums = (numbers.mapInArrow(partial(_pair_sums, centres=centres), SCHEMA).unionByName(none, allowMissingColumns=True)
            .groupBy("first", "second")
            .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in SUMS],
                 *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in BOUNDS]))
    n = F.col("n")
    spread = lambda square, a, b: F.col(square) - F.col(a) * F.col(b) / n
    varies = (n > 1) & (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    scale = F.sqrt(spread("xx", "x", "x")) * F.sqrt(spread("yy", "y", "y"))
    correlation = F.greatest(F.least(spread("xy", "x", "y") / scale, F.lit(1.0)), F.lit(-1.0))
    names = F.array(*[F.lit(c) for c in columns])
    named = lambda at: F.element_at(names, F.col(at) + 1)
    return sums.select(named("first").alias("first_column"), named("second").alias("second_column"),
                       n.alias("n_rows"), F.when(varies, correlation).alias("correlation"))
