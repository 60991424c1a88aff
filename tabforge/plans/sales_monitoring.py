"""Reports that watch the sales feed: how totals fill up, whether new months look like old ones, what outlets lack.

Rows are reduced to one per report, outlet and item, or group of values
before anything is ranked or compared, so the steps after that grow with
the catalogs and the calendar and not with the number of reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.recode import nan_to_null, normalized_text
from tabforge.operators.profile import exact_lower_quantiles, melt_numeric
from tabforge.operators.relational import global_positions
from tabforge.plans.sales_reports import LATEST_REPORTS_SQL
from tabforge.plans.workflows import latest_reports
from tabforge.session import checkpoint_root
from tabforge.sources.tables import load_table

# Days after the end of a week at which its total is looked at.
LOOKED_AT = [1, 2, 7, 14, 30, 60, 90]
# Reports from this day on are new: earlier ones trained the sales model.
NEW_SINCE = dt.date(2025, 1, 1)
SUGGESTIONS = 10

MEASURED = ["item_weight", "item_visibility", "item_mrp"]
WATCHED = ["item_weight", "item_fat_content", "item_visibility", "item_type", "item_mrp", "outlet_identifier",
           "outlet_establishment_year", "outlet_size", "outlet_location_type", "outlet_type"]


def total_completeness(deliveries: DataFrame, days: list[int]) -> DataFrame:
    """Each week's sales as known ``days`` after the week's end, against what is known now.

    A delivered row stands from its arrival until the report's next one, so
    every row is looked at once and adds to those moments that lie between.
    Moments after the latest arrival are left out.
    """
    # Repeated deliveries go first, so that no report's window holds more than its corrections.
    versions = (deliveries.select("report_id", "loaded_at", F.struct(
        "period_start", nan_to_null("item_outlet_sales").alias("sales")).alias("row"))
        .groupBy("report_id", "loaded_at").agg(F.max("row").alias("row")))
    replaced = F.lead("loaded_at").over(Window.partitionBy("report_id").orderBy("loaded_at"))
    versions = versions.select("loaded_at", "row.*", replaced.alias("replaced_at"))
    moment = {d: F.expr(f"period_start + INTERVAL {7 + d} DAYS") for d in days}
    stands = {d: (F.col("loaded_at") <= m) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > m))
              for d, m in moment.items()}
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("sales"))), F.lit(0.0))
    weeks = versions.groupBy("period_start").agg(
        total(F.col("replaced_at").isNull()).alias("final_sales"), F.max("loaded_at").alias("last"),
        F.array(*[F.struct(F.lit(d).alias("days_after"), F.count_if(s).alias("n_reports"), total(s).alias("known_sales"))
                  for d, s in stands.items()]).alias("known"))
    # From here on there is one row per week.
    last = F.max("last").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (weeks.withColumn("last", last).select("period_start", "final_sales", "last", F.inline("known"))
            .where(F.expr("period_start + make_dt_interval(7 + days_after) <= last"))
            .select("period_start", "days_after", "n_reports", "known_sales", "final_sales",
                    F.when(F.col("final_sales") != 0, F.col("known_sales") / F.col("final_sales")).alias("completeness")))


def sales_total_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """How each week's sales total fills up as late and corrected reports arrive."""
    return total_completeness(load_table(spark, table_dir, "outlet_sales"), LOOKED_AT)


SALES_TOTAL_COMPLETENESS_SQL = f"""
WITH d AS (SELECT DISTINCT report_id, loaded_at, period_start,
                  CASE WHEN NOT isnan(item_outlet_sales) THEN item_outlet_sales END AS sales FROM outlet_sales),
     v AS (SELECT *, lead(loaded_at) OVER (PARTITION BY report_id ORDER BY loaded_at) AS replaced_at FROM d),
     w AS (SELECT period_start, coalesce(sum(sales) FILTER (WHERE replaced_at IS NULL), 0) AS final_sales FROM v GROUP BY ALL),
     m AS (SELECT *, period_start + to_days(7 + days_after) AS moment
           FROM w, (SELECT CAST(unnest({LOOKED_AT}) AS INTEGER) AS days_after))
SELECT m.period_start, days_after, count(report_id) AS n_reports, coalesce(sum(sales), 0) AS known_sales, final_sales,
       CASE WHEN final_sales <> 0 THEN coalesce(sum(sales), 0) / final_sales END AS completeness
FROM m LEFT JOIN v ON v.period_start = m.period_start AND loaded_at <= moment
                  AND (replaced_at IS NULL OR replaced_at > moment)
WHERE moment <= (SELECT max(loaded_at) FROM outlet_sales)
GROUP BY m.period_start, days_after, final_sales
"""


def feature_drift(reports: DataFrame, since: dt.date, features: list[str], measured: list[str]) -> DataFrame:
    """Distance between the values of each month from ``since`` on and those of all reports before, by feature.

    The distance is the share of rows that would have to change groups
    (total variation), ``new_share`` the share in groups that the earlier
    reports lack.  Values are groups by themselves; ``measured`` columns are
    grouped by the deciles of the earlier reports, and missing values are
    one group.
    """
    checkpoint_root(reports.sparkSession)
    month = F.when(F.col("period_start") >= F.lit(since), F.date_format("period_start", "yyyy-MM"))
    # Deciles and counts read the same rows: store them once.  Rows without a month are the base.
    rows = reports.select(month.alias("month"), *features).checkpoint()
    # Nine cuts for each measured column.
    found = exact_lower_quantiles(melt_numeric(rows.where("month IS NULL"), measured), "column_name", "value", 10).collect()
    cuts = {c: [r["quantile"] for r in found if r["column_name"] == c] for c in measured}

    def group(c: str) -> Column:
        if c not in measured:
            return F.col(c).cast("string")
        below = F.size(F.filter(F.array(*map(F.lit, cuts[c])), lambda cut: cut < F.col(c))) if cuts[c] else F.lit(0)
        return F.when(nan_to_null(c).isNotNull(), below.cast("string"))

    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), group(c).alias("value")) for c in features]))
    counts = rows.select("month", values).groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_reports"))
    n_base = rows.where("month IS NULL").count()
    in_base = F.max(F.when(F.col("month").isNull(), F.col("n"))).over(Window.partitionBy("feature", "value"))
    compared = counts.withColumn("base_n", in_base).join(totals, "month")  # leaves out the base itself
    if not n_base:
        nothing = F.lit(None).cast("double")
        return compared.groupBy("month", "feature").agg(
            F.max("n_reports").alias("n_reports"), F.max(nothing).alias("distance"), F.max(nothing).alias("new_share"))
    share, base_share = F.col("n") / F.col("n_reports"), F.coalesce("base_n", F.lit(0)) / F.lit(n_base)
    return compared.groupBy("month", "feature").agg(
        F.max("n_reports").alias("n_reports"), F.sum(F.greatest(share - base_share, F.lit(0.0))).alias("distance"),
        F.sum(F.when(F.col("base_n").isNull(), share).otherwise(0.0)).alias("new_share"))


def sales_feature_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drift of every month's reports from those that the sales model was trained on."""
    reports = latest_reports(spark, table_dir).withColumn("item_fat_content", normalized_text("item_fat_content"))
    return feature_drift(reports, NEW_SINCE, WATCHED, MEASURED)


def _feature_drift_sql() -> str:
    def value(c: str) -> str:
        if c in MEASURED:
            cuts = ", ".join(f"{i / 10}" for i in range(1, 10))
            return (f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN CAST(len(list_filter(coalesce((SELECT quantile_disc({c}, "
                    f"[{cuts}]) FROM r WHERE month IS NULL AND NOT isnan({c})), []), lambda q: q < {c})) AS VARCHAR) END")
        return "lower(trim(item_fat_content))" if c == "item_fat_content" else f"CAST({c} AS VARCHAR)"

    long = " UNION ALL ".join(f"SELECT month, '{c}' AS feature, {value(c)} AS value FROM r" for c in WATCHED)
    return f"""
WITH r AS (SELECT *, CASE WHEN period_start >= '{NEW_SINCE}' THEN strftime(period_start, '%Y-%m') END AS month
           FROM {LATEST_REPORTS_SQL}),
     l AS ({long}),
     b AS (SELECT feature, value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
           FROM l WHERE month IS NULL GROUP BY feature, value),
     t AS (SELECT month, feature, count(*) AS n_reports FROM l WHERE month IS NOT NULL GROUP BY ALL),
     m AS (SELECT month, feature, value, count(*) AS n FROM l WHERE month IS NOT NULL GROUP BY ALL),
     g AS (SELECT t.month, t.feature, b.value, b.share AS base_share, 0 AS share FROM t JOIN b USING (feature)
           UNION ALL SELECT m.month, m.feature, m.value, 0, n / n_reports FROM m JOIN t USING (month, feature)),
     s AS (SELECT month, feature, value, sum(base_share) AS base_share, sum(share) AS share FROM g GROUP BY ALL)
SELECT month, feature, n_reports, CASE WHEN EXISTS (FROM b) THEN sum(abs(share - base_share)) / 2 END AS distance,
       CASE WHEN EXISTS (FROM b) THEN coalesce(sum(share) FILTER (WHERE base_share = 0), 0) END AS new_share
FROM s JOIN t USING (month, feature) GROUP BY month, feature, n_reports
"""


SALES_FEATURE_DRIFT_SQL = _feature_drift_sql()


def assortment_gaps(reports: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` items for each outlet that it does not carry but outlets of its type carry most widely.

    The items of a type are put in order once.  What an outlet lacks are
    then the gaps between the places of the items that it carries, so it is
    never paired with the whole catalog.
    """
    checkpoint_root(reports.sparkSession)
    outlet = Window.partitionBy("outlet_identifier")
    carried = (reports.groupBy("outlet_identifier", "item_identifier")
               .agg(F.sum(nan_to_null("item_outlet_sales")).alias("sales"),
                    F.max(F.struct("report_id", "outlet_type")).alias("last"))
               .select("outlet_identifier", "item_identifier", "sales",
                       F.max("last").over(outlet)["outlet_type"].alias("outlet_type")).checkpoint())
    items = (carried.groupBy("outlet_type", "item_identifier")
             .agg(F.count(F.lit(1)).alias("n_peers"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("peer_sales")))
    # Numbered over all types, then counted from each type's first item, so that no task sorts a whole catalog.
    placed = global_positions(items, [F.asc("outlet_type"), F.desc("n_peers"), F.desc("peer_sales"), F.asc("item_identifier")])
    firsts = placed.groupBy("outlet_type").agg(F.min("position").alias("first"))
    ranked = placed.join(firsts, "outlet_type").withColumn("place", (F.col("position") - F.col("first") + 1).cast("int"))
    places = (carried.join(ranked, ["outlet_type", "item_identifier"]).select("outlet_identifier", "outlet_type", "place")
              .unionByName(carried.select("outlet_identifier", "outlet_type", F.lit(0).alias("place")).distinct()))
    by_place = outlet.orderBy("place")
    # Items lacking before this place, and those lacking between it and the next one carried.
    places = places.withColumns({"before": F.col("place") - F.row_number().over(by_place) + 1,
                                 "next": F.lead("place").over(by_place)})
    left = F.lit(most) - F.col("before")
    gap = F.least(left, F.col("next") - F.col("place") - 1)  # after the last one carried: all that are left
    lacking = places.withColumn("gap", gap).where("gap > 0").select(
        "outlet_identifier", "outlet_type", "place", "before", F.explode(F.sequence(F.lit(1), F.col("gap"))).alias("step"))
    return (lacking.select("outlet_identifier", "outlet_type", (F.col("before") + F.col("step")).alias("rank"),
                           (F.col("place") + F.col("step")).alias("place"))
            .join(ranked, ["outlet_type", "place"])
            .select("outlet_identifier", "rank", "item_identifier", "n_peers", "peer_sales"))


def outlet_assortment_gaps(spark: SparkSession, table_dir: str, since: dt.date = NEW_SINCE) -> DataFrame:
    """Items that each outlet could take up, judged by what outlets of its type have reported since ``since``."""
    return assortment_gaps(latest_reports(spark, table_dir).where(F.col("period_start") >= F.lit(since)), SUGGESTIONS)


OUTLET_ASSORTMENT_GAPS_SQL = f"""
WITH r AS (SELECT * FROM {LATEST_REPORTS_SQL} WHERE period_start >= '{NEW_SINCE}'),
     o AS (SELECT outlet_identifier, arg_max(outlet_type, report_id) AS outlet_type FROM r GROUP BY ALL),
     c AS (SELECT outlet_identifier, item_identifier, sum(item_outlet_sales) FILTER (WHERE NOT isnan(item_outlet_sales)) AS sales
           FROM r GROUP BY ALL),
     t AS (SELECT outlet_type, item_identifier, count(*) AS n_peers, coalesce(sum(sales), 0) AS peer_sales
           FROM c JOIN o USING (outlet_identifier) GROUP BY ALL)
SELECT outlet_identifier, CAST(row_number() OVER (PARTITION BY outlet_identifier
                                                  ORDER BY n_peers DESC, peer_sales DESC, item_identifier) AS INTEGER) AS rank,
       item_identifier, n_peers, peer_sales
FROM o JOIN t USING (outlet_type) ANTI JOIN c USING (outlet_identifier, item_identifier)
QUALIFY rank <= {SUGGESTIONS}
"""
