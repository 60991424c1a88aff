"""Batch ingest of sales report deliveries, and the keyed upsert of the current sales table.

``ingest_sales_feed`` validates delivered rows, writes bad rows with their
reason to a quarantine folder, drops exact re-deliveries and writes the
clean table partitioned by the month of ``period_start``.

``upsert_reports`` merges a batch of deliveries into a versioned current
table keyed by ``report_id``.  The table is stored by the month of
``period_start``; a version (``v=<n>-<id>``) is a short list of the folder
that holds each month.  A merge writes new folders for the months that the
batch touches and a new list, and never changes what is there, so a reader
always sees a complete version and a failed merge leaves the table as it
was.  The latest delivery of a report wins; merging the same batch again,
or the batches in another order, gives the same table.

Every folder is written once: targets that already exist are an error,
and nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tabforge.functions.recode import nan_to_null
from tabforge.operators.relational import latest_per_key
from tabforge.session import scratch_path
from tabforge.sources.tables import OUTLET_SALES, load_table

SALES_COLUMNS = [f.name for f in OUTLET_SALES.fields]
MONTH = "period_month"
# A delivery with the arrival time of the row that the table holds.
TIED = "tied"
# A version of the current table: the folder, relative to the table's, of every month, and the latest arrival merged.
VERSION_SCHEMA = StructType([StructField(MONTH, StringType()), StructField("folder", StringType()),
                             StructField("merged_until", TimestampNTZType())])

# Ordering that decides between two deliveries of one report: the later
# arrival wins; the remaining columns break exact ties deterministically.
TIE_BREAK_COLUMNS = [c for c in SALES_COLUMNS if c not in ("report_id", "loaded_at")]

# When the table that the incremental merge starts from was last merged.
LAST_MERGE = "2025-07-01 00:00:00"


def rejection_reason() -> Column:
    """Why a delivered report row is unusable, or NULL when it is good."""
    required = ["report_id", "period_start", "loaded_at", "item_identifier", "outlet_identifier"]
    reason = None
    for c in required:
        cond, text = F.col(c).isNull(), F.lit(f"missing {c}")
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    mrp, vis = F.col("item_mrp"), F.col("item_visibility")
    return (reason.when(mrp.isNull(), F.lit("missing item_mrp"))
            .when(mrp <= 0, F.lit("item_mrp not positive"))
            .when((vis < 0) | (vis > 1) | F.isnan(vis), F.lit("item_visibility outside 0..1")))


def clean_values(df: DataFrame) -> DataFrame:
    """NaN item weights become NULL; every other value is kept as delivered."""
    return df.withColumn("item_weight", nan_to_null("item_weight"))


def ingest_sales_feed(deliveries: DataFrame, clean_path: str, quarantine_path: str,
                      n_partitions: int | None = None) -> DataFrame:
    """Validate, quarantine, dedupe and write deliveries; return the written clean table.

    Good rows are range-partitioned on (month, report_id): the exact
    dedupe needs no further shuffle, a hot outlet is spread over many
    tasks, and each task writes files for a few months only.
    """
    spark = deliveries.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checked = deliveries.withColumn("reason", rejection_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    good = clean_values(checked.where(F.col("reason").isNull()).drop("reason"))
    good = good.withColumn(MONTH, F.date_format("period_start", "yyyy-MM"))
    good = good.repartitionByRange(n, MONTH, "report_id").dropDuplicates()
    good.write.mode("errorifexists").partitionBy(MONTH).parquet(clean_path)
    # The declared schema also reads a delivery without any good row.
    return spark.read.schema(OUTLET_SALES).parquet(clean_path).select(*SALES_COLUMNS)


def sales_feed_ingest(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the delivered sales report files into a clean table and a quarantine folder."""
    root = output_dir or scratch_path(spark, "sales-feed")
    deliveries = load_table(spark, table_dir, "outlet_sales")
    return ingest_sales_feed(deliveries, f"{root}/clean", f"{root}/quarantine")


def _rule_sql() -> str:
    return ("report_id IS NOT NULL AND period_start IS NOT NULL AND loaded_at IS NOT NULL "
            "AND item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL AND item_mrp IS NOT NULL "
            "AND item_mrp > 0 AND NOT coalesce(item_visibility < 0 OR item_visibility > 1 "
            "OR isnan(item_visibility), false)")


def _clean_columns_sql() -> str:
    return ", ".join("CASE WHEN isnan(item_weight) THEN NULL ELSE item_weight END AS item_weight"
                     if c == "item_weight" else c for c in SALES_COLUMNS)


CLEAN_SALES_FEED_SQL = f"SELECT DISTINCT {_clean_columns_sql()} FROM outlet_sales WHERE {_rule_sql()}"


def latest_deliveries(df: DataFrame) -> DataFrame:
    """One row per non-NULL report_id: its latest delivery (exact copies count once)."""
    return latest_per_key(df, "report_id", "loaded_at", tie_break=TIE_BREAK_COLUMNS)


def month_of_report() -> Column:
    """The month a report is stored under; reports without a period share one."""
    return F.coalesce(F.date_format("period_start", "yyyy-MM"), F.lit("none"))


_VERSION = re.compile(r"v=(\d+)-[0-9a-f]+")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def completed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> folder of every version whose write completed (has ``_SUCCESS``).

    A failed or repeated attempt of the same version leaves another
    folder; the attempts hold the same rows, so any completed one serves.
    """
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for status in fs.listStatus(p):
        m = _VERSION.fullmatch(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(m.group(1)), status.getPath().toString())
    return found


def version_before(spark: SparkSession, root: str, version: int | None = None) -> str | None:
    """Folder of the latest completed version (below ``version`` when given)."""
    found = {v: p for v, p in completed_versions(spark, root).items() if version is None or v < version}
    return found[max(found)] if found else None


def new_version_path(root: str, version: int) -> str:
    return f"{root}/v={version:012d}-{uuid.uuid4().hex[:8]}"


def _month_folders(spark: SparkSession, version_path: str) -> dict[str, str]:
    return {r[MONTH]: r.folder for r in spark.read.schema(VERSION_SCHEMA).parquet(version_path).collect()}


def _read_folders(spark: SparkSession, root: str, folders: Collection[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], OUTLET_SALES)
    return spark.read.schema(OUTLET_SALES).parquet(*[f"{root}/{folder}" for folder in folders])


def read_version(spark: SparkSession, root: str, version_path: str, months: Collection[str] | None = None) -> DataFrame:
    """The current table as of a version, or only some months of it."""
    found = _month_folders(spark, version_path)
    return _read_folders(spark, root, [f for m, f in found.items() if months is None or m in months])


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current table under ``root``; empty when nothing was merged yet."""
    latest = version_before(spark, root)
    return read_version(spark, root, latest) if latest else _read_folders(spark, root, [])


def _write_months(df: DataFrame, root: str, gather: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """``df`` written once to a new folder under ``root`` and read from there, and the folder of each of its months.

    Rows without a month of their own (column ``period_month``) get that of their period.  Every task writes
    its share of each month.  With ``gather`` the rows are shuffled first, which gives a month few files,
    however many tasks its rows come from, and splits a large one.
    """
    spark, data = df.sparkSession, f"months-{uuid.uuid4().hex}"
    if MONTH not in df.columns:
        df = df.withColumn(MONTH, month_of_report())
    rows = df.hint("rebalance", F.col(MONTH)) if gather else df
    rows.write.mode("errorifexists").partitionBy(MONTH).parquet(f"{root}/{data}")
    fs, path = _hadoop_path(spark, f"{root}/{data}")
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    found = {n.removeprefix(f"{MONTH}="): f"{data}/{n}" for n in names if n.startswith(f"{MONTH}=")}
    return spark.read.schema(df.schema).parquet(f"{root}/{data}"), found


def _rows_that_win(spark: SparkSession, root: str, folders: dict[str, str],
                   batch: DataFrame) -> tuple[DataFrame, dict[str, str | None]]:
    """The batch's rows that change the table, with ``change`` (inserted or updated) and the month held before.

    They are stored by month, and the folder of each month is returned too
    (None for a month whose rows are in two folders).
    Of the table only keys and arrival times are read, and a small batch is
    broadcast to them.  Whole rows are read only where a delivery has the
    arrival time of the row it meets: a copy of it changes nothing.
    """
    rows = latest_deliveries(batch)
    if not folders:
        return _write_months(rows.withColumns({"held_month": F.lit(None).cast("string"), "change": F.lit("inserted")}), root)
    held = _read_folders(spark, root, folders.values()).select(
        "report_id", F.col("loaded_at").alias("held_at"), month_of_report().alias("held_month"))
    met = held.join(batch.select("report_id"), "report_id", "left_semi")
    later = F.col("loaded_at").isNotNull() & (F.col("held_at").isNull() | (F.col("loaded_at") > F.col("held_at")))
    change = (F.when(F.col("held_month").isNull(), "inserted").when(later, "updated")
              .when(F.col("loaded_at").eqNullSafe(F.col("held_at")), TIED))
    # Ties are kept apart from the months, which are complete without those that lose.
    month = F.when(F.col("change") == TIED, TIED).otherwise(month_of_report())
    found, placed = _write_months(rows.join(met, "report_id", "left").withColumn("change", change)
                                  .where("change is not null").drop("held_at").withColumn(MONTH, month), root)
    news = found.where(F.col(MONTH) != TIED)
    if not placed.pop(TIED, None):
        return news, placed
    ties = found.where(F.col(MONTH) == TIED).drop(MONTH)
    months = {r.held_month for r in ties.select("held_month").distinct().collect()}
    before = (_read_folders(spark, root, [folders[m] for m in months]).select(*SALES_COLUMNS)
              .join(ties.select("report_id"), "report_id", "left_semi").select(*SALES_COLUMNS))
    won = latest_deliveries(before.unionByName(ties.select(*SALES_COLUMNS))).subtract(before)
    won = won.join(ties.select("report_id", "held_month"), "report_id").withColumn("change", F.lit("updated"))
    won, won_placed = _write_months(won, root)
    return news.unionByName(won), {**placed, **{m: None if m in placed else f for m, f in won_placed.items()}}


def _merge(spark: SparkSession, root: str, batch: DataFrame) -> tuple[str, DataFrame]:
    """Merge a batch as the next version; returns the version's path and the rows that changed the table."""
    done = completed_versions(spark, root)
    latest = max(done, default=0)
    folders = _month_folders(spark, done[latest]) if done else {}
    batch = batch.select(*SALES_COLUMNS)
    news, placed = _rows_that_win(spark, root, folders, batch)
    replaced = news.where("held_month is not null")
    touched = {*placed, *(r.held_month for r in replaced.select("held_month").distinct().collect())}
    # Months that the table did not have are complete as they were just written, unless two folders hold them.
    old = {m: f for m, f in folders.items() if m in touched}
    rewritten = {*old, *(m for m, f in placed.items() if f is None)}
    folders = {m: f for m, f in {**folders, **placed}.items() if m not in rewritten}
    if rewritten:
        before = _read_folders(spark, root, old.values()).join(replaced.select("report_id"), "report_id", "left_anti")
        added = news.where(F.col(MONTH).isin(*rewritten)).select(*SALES_COLUMNS)
        folders |= _write_months(before.unionByName(added), root, gather=True)[1]
    times = [merged_until(spark, done[latest]) if done else None,
             batch.where("report_id is not null").agg(F.max("loaded_at")).first()[0]]
    until = max((t for t in times if t is not None), default=None)
    out = new_version_path(root, latest + 1)
    (spark.createDataFrame([(m, f, until) for m, f in sorted(folders.items())], VERSION_SCHEMA)
     .coalesce(1).write.mode("errorifexists").parquet(out))
    return out, news


def upsert_reports(spark: SparkSession, root: str, batch: DataFrame) -> str:
    """Merge ``batch`` into the current table under ``root`` as its next version; returns the version's path.

    Only months that gain, lose or change a report are rewritten; of the
    others only keys and arrival times are read.  Merging is idempotent, so
    a batch that is merged again after a failure gives the same table in a
    further version; no batch is ever skipped.  One writer at a time may
    merge into a table.
    """
    return _merge(spark, root, batch)[0]


def merged_until(spark: SparkSession, version_path: str) -> datetime | None:
    """The latest arrival time that a version, or one before it, has merged."""
    return spark.read.schema(VERSION_SCHEMA).parquet(version_path).agg(F.max("merged_until")).first()[0]


def merge_newer_deliveries(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Merge the deliveries that arrived since the last version; returns the whole table with each row's ``change``.

    ``change`` is inserted, updated or unchanged.  Deliveries with the very
    time of the last merged one are merged again, which changes nothing
    unless some of them are new.  Rows without an arrival time are never
    newer; only the first merge takes them.
    """
    last = version_before(spark, root)
    since = merged_until(spark, last) if last else None
    if since is not None:
        deliveries = deliveries.where(F.col("loaded_at") >= F.lit(str(since)).cast("timestamp_ntz"))
    version, news = _merge(spark, root, deliveries)
    current = read_version(spark, root, version).select(*SALES_COLUMNS)
    return (current.join(news.select("report_id", "change"), "report_id", "left")
            .select(*SALES_COLUMNS, F.coalesce("change", F.lit("unchanged")).alias("change")))


def delivery_batches(deliveries: DataFrame) -> list[DataFrame]:
    """The deliveries cut into batches by the year they arrived in (a handful of batches).

    A batch is a range of arrival times, which the scan can skip by.
    """
    arrived = F.col("loaded_at")
    start = lambda year: F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")
    years = {r[0] for r in deliveries.select(F.year(arrived)).distinct().collect()}
    undated = [deliveries.where(arrived.isNull())] if None in years else []
    return undated + [deliveries.where((arrived >= start(y)) & (arrived < start(y + 1))) for y in sorted(years - {None})]


def sales_report_upsert(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the sales report deliveries, batch by batch, into the current table keyed by report."""
    root = output_dir or scratch_path(spark, "current-sales")
    deliveries = load_table(spark, table_dir, "outlet_sales")
    for batch in delivery_batches(deliveries):
        upsert_reports(spark, root, batch)
    return read_current(spark, root)


def _latest_sql(where: str, columns: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", *TIE_BREAK_COLUMNS])
    return (f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY {order}) AS rn "
            f"FROM outlet_sales WHERE {where}) WHERE rn = 1")


CURRENT_REPORTS_SQL = _latest_sql("report_id IS NOT NULL", ", ".join(SALES_COLUMNS))


def sales_report_upsert_incremental(spark: SparkSession, table_dir: str, output_dir: str | None = None,
                                    last_merge: str = LAST_MERGE) -> DataFrame:
    """Bring a current table that was last merged at ``last_merge`` up to date and tell what that changed."""
    root = output_dir or scratch_path(spark, "current-sales")
    deliveries = load_table(spark, table_dir, "outlet_sales")
    upsert_reports(spark, root, deliveries.where(F.col("loaded_at") < F.lit(last_merge).cast("timestamp_ntz")))
    return merge_newer_deliveries(spark, root, deliveries)


REPORT_CHANGES_SQL = f"""
SELECT n.*, CASE WHEN o.report_id IS NULL THEN 'inserted' WHEN n.loaded_at > o.loaded_at THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({CURRENT_REPORTS_SQL}) n
LEFT JOIN ({_latest_sql(f"report_id IS NOT NULL AND loaded_at < TIMESTAMP '{LAST_MERGE}'", "report_id, loaded_at")}) o
       USING (report_id)
"""
