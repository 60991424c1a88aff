"""Missing-value repair: column imputers and the group-mean imputer.

Row dropping and constant fills are single Spark calls (``df.na.drop``,
``df.na.fill``) and are used directly by the queries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Imputer, ImputerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.recode import nan_to_null
from tabforge.operators.profile import exact_lower_medians, melt_numeric
from tabforge.operators.relational import attach_small, one_row


def fit_imputer(df: DataFrame, cols: Sequence[str], strategy: str, relative_error: float = 0.001,
                suffix: str = "_imputed") -> ImputerModel:
    """MLlib imputer writing ``<c><suffix>`` for each column.

    ``mean`` (cast to the column type, so integers truncate toward zero),
    ``mode`` (smallest value wins a tie) and ``median`` (approximate, with the
    given rank error, from a mergeable quantile sketch).  NULL and NaN are
    missing.  The fitted model can be saved inside a PipelineModel.
    """
    imp = Imputer(inputCols=list(cols), outputCols=[c + suffix for c in cols], strategy=strategy,
                  relativeError=relative_error)
    return imp.fit(df)


def impute_approx_median(df: DataFrame, cols: Sequence[str], relative_error: float = 0.001,
                         suffix: str = "_imputed") -> DataFrame:
    """Append ``<c><suffix>`` with gaps set to a present value ranked within ``relative_error * n`` of ``ceil(n / 2)``.

    One aggregate pass builds a mergeable quantile sketch per column.  Its
    accuracy is at least ten times finer than the stated error, which also
    keeps columns with few present values within the bound.
    """
    accuracy = max(10_000, math.ceil(10 / relative_error))
    stats = one_row(df.agg(*[F.percentile_approx(nan_to_null(c).cast("double"), 0.5, accuracy).alias(f"m{i}")
                             for i, c in enumerate(cols)]))
    fills = {c: stats[f"m{i}"] for i, c in enumerate(cols)}
    out = df
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        out = out.withColumn(c + suffix, F.coalesce(nan_to_null(c), F.lit(fills.get(c)).cast(dtype)).cast(dtype))
    return out


def impute_exact_median(df: DataFrame, cols: Sequence[str], suffix: str = "_imputed") -> DataFrame:
    """Append ``<c><suffix>`` with gaps set to the exact lower median of ``c``.

    The lower median is the smallest present value ``v`` with at least half
    of the present values ``<= v`` (``percentile_disc(0.5)``), so the fill
    always occurs in the column.  All columns are ranked in one distributed
    sort of their long form; only one number per column reaches the driver.
    """
    medians = exact_lower_medians(melt_numeric(df, cols), "column_name", "value")
    med = {r["column_name"]: r["median"] for r in medians.limit(len(cols)).collect()}
    out = df
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        out = out.withColumn(c + suffix, F.coalesce(nan_to_null(c), F.lit(med.get(c)).cast(dtype)).cast(dtype))
    return out


def group_means(df: DataFrame, value: str, keys: Sequence[str], name: str) -> DataFrame:
    """Mean of present (non-NULL, non-NaN) ``value`` per non-NULL key."""
    present_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(present_keys)
        .groupBy(*keys)
        .agg(F.avg(nan_to_null(value)).alias(name))
    )


def impute_group_mean(df: DataFrame, value: str, keys: Sequence[str], out: str) -> DataFrame:
    """``out`` = ``value`` when present, else the mean of ``value`` in the row's group.

    Means are computed with a partial aggregate (map-side combine, so a hot
    group costs nothing extra) and joined back as a broadcast when the
    number of groups is small.  A row with a NULL key, or a group without
    any present value, keeps NULL.
    """
    means = group_means(df, value, keys, "_group_mean")
    joined = attach_small(df, means, keys)
    return joined.withColumn(out, F.coalesce(nan_to_null(value), F.col("_group_mean"))).drop("_group_mean")
