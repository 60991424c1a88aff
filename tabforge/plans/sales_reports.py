"""Reports on the sales feed: the trend of each outlet, one record per item, and the quality of each month's arrivals.

Outlets, items and reports are repeated unevenly, so every grouping here
starts from partial aggregates and no window runs over the raw rows of an
outlet or an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.recode import lookup, nan_to_null, normalized_text
from tabforge.functions.sales_codes import FAT_CODE
from tabforge.plans.workflows import latest_reports
from tabforge.session import scratch_path
from tabforge.sources.tables import load_table

# Canonical fat contents in the order of their codes.
FAT_NAMES = ["Low Fat", "Regular"]
FAT_NAME = {spelling: FAT_NAMES[code] for spelling, code in FAT_CODE.items()}
# A report is late when it arrives more than three days after its week has ended.
LATE = "INTERVAL 10 DAYS"


def _weeks_before(value: str, first_day: int, last_day: int) -> Column:
    """``value`` over the outlet's weeks that began ``last_day`` to ``first_day`` days earlier, however many there are."""
    return F.expr(f"{value} OVER (PARTITION BY outlet_identifier ORDER BY period_start "
                  f"RANGE BETWEEN INTERVAL {first_day} DAYS PRECEDING AND INTERVAL {last_day} DAYS PRECEDING)")


def weekly_trend(reports: DataFrame) -> DataFrame:
    """Sales of each outlet and week beside its mean over four weeks before and the week a year (52 weeks) earlier.

    The frames are ranges of calendar time, so a week without reports is a
    gap: it neither counts as zero nor lets an older week move up.
    """
    weeks = reports.groupBy("outlet_identifier", "period_start").agg(F.sum("item_outlet_sales").alias("total_sales"))
    year_ago = F.col("year_ago_sales")
    return (weeks.withColumns({"recent_mean": _weeks_before("avg(total_sales)", 28, 1),
                               "year_ago_sales": _weeks_before("max(total_sales)", 364, 364)})
            .withColumn("year_ratio", F.when(year_ago > 0, F.col("total_sales") / year_ago)))


def outlet_sales_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every outlet's weekly sales against its recent weeks and the same week a year earlier."""
    return weekly_trend(latest_reports(spark, table_dir))


LATEST_REPORTS_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY loaded_at DESC) AS rn
                FROM outlet_sales WHERE report_id IS NOT NULL) WHERE rn = 1)"""

OUTLET_SALES_TREND_SQL = f"""
WITH w AS (SELECT outlet_identifier, period_start, sum(item_outlet_sales) AS total_sales
           FROM {LATEST_REPORTS_SQL} GROUP BY ALL)
SELECT w.outlet_identifier, w.period_start, w.total_sales,
       (SELECT avg(r.total_sales) FROM w r WHERE r.outlet_identifier = w.outlet_identifier
          AND r.period_start BETWEEN w.period_start - INTERVAL 28 DAYS AND w.period_start - INTERVAL 1 DAY) AS recent_mean,
       y.total_sales AS year_ago_sales,
       CASE WHEN y.total_sales > 0 THEN w.total_sales / y.total_sales END AS year_ratio
FROM w LEFT JOIN w y ON y.outlet_identifier = w.outlet_identifier AND y.period_start = w.period_start - INTERVAL 364 DAYS
"""


def item_records(reports: DataFrame) -> DataFrame:
    """One agreed record per item: its most frequent type, fat content and weight, and whether reports disagree.

    Missing values don't vote; ties go to the smallest value.  The price is
    that of the latest week (greatest ``report_id`` among equals).  Votes
    are counted in three steps (reports per set of values, per value, per
    item), so an item with very many reports or values meets in no one task.
    """
    votes = (reports.select("item_identifier", "item_type",
                            lookup(normalized_text("item_fat_content"), FAT_NAME).alias("fat_content"),
                            nan_to_null("item_weight").alias("item_weight"),
                            F.struct("period_start", "report_id", "item_mrp").alias("last"))
             .groupBy("item_identifier", "item_type", "fat_content", "item_weight")
             .agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last")))
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    entry = lambda name, text, number: F.struct(F.lit(name).alias("attribute"), text.alias("text"), number.alias("number"))
    values = (votes.select("item_identifier", "n", "last", F.explode(F.array(
        entry("type", F.col("item_type"), no_number), entry("fat", F.col("fat_content"), no_number),
        entry("weight", no_text, F.col("item_weight")))).alias("value"))
        .groupBy("item_identifier", "value").agg(F.sum("n").alias("n"), F.max("last").alias("last")))
    present = F.col("value.text").isNotNull() | F.col("value.number").isNotNull()
    agreed = (values.groupBy("item_identifier", "value.attribute")
              .agg(F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "value.text", "value.number"))).alias("best"),
                   F.count_if(present).alias("n_values"), F.sum("n").alias("n"), F.max("last").alias("last")))
    of = lambda name, field: F.max(F.when(F.col("attribute") == name, F.col(field)))
    return agreed.groupBy("item_identifier").agg(
        of("type", "best.text").alias("item_type"), of("fat", "best.text").alias("fat_content"),
        of("weight", "best.number").alias("item_weight"), F.max("last")["item_mrp"].alias("last_mrp"),
        of("type", "n").alias("n_reports"), (F.max("n_values") > 1).alias("has_conflict"))


def item_master(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the table of agreed item records, taken from the latest delivery of every report, and return it."""
    path = output_dir or scratch_path(spark, "item-master")
    records = item_records(latest_reports(spark, table_dir))
    records.write.mode("errorifexists").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def _item_master_sql() -> str:
    fat = "CASE lower(trim(item_fat_content)) " + " ".join(
        f"WHEN '{k}' THEN '{v}'" for k, v in FAT_NAME.items()) + " END"
    best = lambda c: (f"SELECT item_identifier, first({c} ORDER BY n DESC, {c}) AS {c}, count(*) AS n_{c} FROM "
                      f"(SELECT item_identifier, {c}, count(*) AS n FROM r WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY ALL")
    return f"""
WITH r AS (SELECT item_identifier, report_id, period_start, item_mrp, item_type, {fat} AS fat_content,
                  CASE WHEN NOT isnan(item_weight) THEN item_weight END AS item_weight FROM {LATEST_REPORTS_SQL}),
     t AS ({best('item_type')}), f AS ({best('fat_content')}), w AS ({best('item_weight')}),
     i AS (SELECT item_identifier, first(item_mrp ORDER BY period_start DESC, report_id DESC) AS last_mrp,
                  count(*) AS n_reports FROM r GROUP BY ALL)
SELECT item_identifier, item_type, fat_content, item_weight, last_mrp, n_reports,
       coalesce(n_item_type > 1, false) OR coalesce(n_fat_content > 1, false) OR coalesce(n_item_weight > 1, false)
         AS has_conflict
FROM i LEFT JOIN t USING (item_identifier) LEFT JOIN f USING (item_identifier) LEFT JOIN w USING (item_identifier)
"""


ITEM_MASTER_SQL = _item_master_sql()


def monthly_feed_audit(deliveries: DataFrame) -> DataFrame:
    """Repeats, corrections, late arrivals and gaps of the delivered rows, by month of arrival.

    A repeat equals another row in every column and is counted once
    elsewhere.  Of each row only its key, times and findings are shuffled,
    with a hash of all its values that tells repeats from corrections.
    """
    weight, sales = F.col("item_weight"), F.col("item_outlet_sales")
    findings = {
        "late": F.col("loaded_at") > F.col("period_start") + F.expr(LATE),
        "no_weight": weight.isNull() | F.isnan(weight),
        "unreported": sales.isNull(),
        "negative": sales < 0,
        "unknown_fat": lookup(normalized_text("item_fat_content"), FAT_CODE).isNull(),
    }
    # A hash skips NULL, so where the gaps are is hashed as well.
    values = F.xxhash64(*deliveries.columns, *[F.col(c).isNull() for c in deliveries.columns])
    rows = (deliveries.select("report_id", "loaded_at", values.alias("values"),
                              *[F.coalesce(found, F.lit(False)).alias(name) for name, found in findings.items()])
            .groupBy("report_id", "loaded_at", "values", *findings).agg(F.count(F.lit(1)).alias("n")))
    earliest = F.min("loaded_at").over(Window.partitionBy("report_id"))
    rows = rows.withColumn("correction", F.col("report_id").isNotNull() & (F.col("loaded_at") > earliest))
    return rows.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("month")).agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeats"),
        F.count_if("correction").alias("n_corrections"),
        *[F.count_if(name).alias(f"n_{name}") for name in findings])


def sales_feed_monthly_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of the sales report feed for each month of arrival."""
    return monthly_feed_audit(load_table(spark, table_dir, "outlet_sales"))


MONTHLY_FEED_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM outlet_sales GROUP BY ALL),
     c AS (SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY report_id) AS correction FROM d)
SELECT strftime(loaded_at, '%Y-%m') AS month, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeats, count(*) FILTER (WHERE correction) AS n_corrections,
       count(*) FILTER (WHERE loaded_at > period_start + INTERVAL 10 DAYS) AS n_late,
       count(*) FILTER (WHERE item_weight IS NULL OR isnan(item_weight)) AS n_no_weight,
       count(*) FILTER (WHERE item_outlet_sales IS NULL) AS n_unreported,
       count(*) FILTER (WHERE item_outlet_sales < 0) AS n_negative,
       count(*) FILTER (WHERE lower(trim(item_fat_content)) NOT IN ('low fat', 'lf', 'regular', 'reg')) AS n_unknown_fat
FROM c GROUP BY ALL
"""
