"""Structured Streaming ingest of the sales report feed.

A file stream over the delivery folder (declared schema, files in arrival
order) feeds ``foreachBatch``.  Each micro-batch

1. writes rows without ``report_id`` or ``loaded_at`` to the quarantine;
2. turns NaN item weights into NULL;
3. upserts the rest into the versioned current-reports table (the latest
   delivery of a report wins, copies count once);
4. optionally refreshes the weekly totals per outlet for exactly the
   (outlet, week) groups that the batch's reports are in now or were in
   before, so a correction replaces the old value, also when it moves a
   report, and a late report lands in its own week whenever it arrives.

Progress lives in the stream checkpoint.  Every merge writes a new version
folder.  Merging a batch again changes nothing, so a batch replayed after a
crash, or a stream started anew with another checkpoint, neither loses nor
doubles a delivery; nothing is dropped for being late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabforge.operators.relational import MAX_BROADCAST_ROWS
from tabforge.plans.ingest import (
    SALES_COLUMNS,
    clean_values,
    completed_versions,
    month_of_report,
    new_version_path,
    read_version,
    upsert_reports,
    version_before,
)
from tabforge.session import checkpoint_root
from tabforge.sources.tables import OUTLET_SALES

WEEK_KEYS = ["outlet_identifier", "period_start"]
TOTALS_SCHEMA = "outlet_identifier string, period_start timestamp_ntz, n_reports bigint, total_sales double, " \
                "n_unreported bigint"


def weekly_totals(reports: DataFrame) -> DataFrame:
    """Reports, total reported sales and unreported count per (outlet, week)."""
    return reports.groupBy(*WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("item_outlet_sales").alias("total_sales"),
        F.count_if(F.col("item_outlet_sales").isNull()).alias("n_unreported"),
    )


def _in_weeks(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on outlet and week, in which a missing outlet or week equals another missing one."""
    keys = keys.select(*[F.col(c).alias(f"touched_{c}") for c in WEEK_KEYS])
    outlet, week = (F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in WEEK_KEYS)
    return df.join(keys, outlet & week, how)


def refresh_totals(previous: DataFrame, current: DataFrame, touched: DataFrame) -> DataFrame:
    """Totals after a batch: untouched groups as before, touched groups recomputed.

    A touched group that has no report left disappears.  ``touched`` is bounded by outlets times
    weeks; when it is small it is broadcast, so neither big side shuffles
    for the semi and anti joins.
    """
    n = touched.limit(MAX_BROADCAST_ROWS + 1).count()
    keys = F.broadcast(touched) if n <= MAX_BROADCAST_ROWS else touched
    fresh = weekly_totals(_in_weeks(current, keys, "left_semi"))
    return _in_weeks(previous, keys, "left_anti").unionByName(fresh)


class ReportFeedSink:
    """The ``foreachBatch`` function: quarantine, upsert and totals for one micro-batch."""

    def __init__(self, current_root: str, quarantine_root: str, totals_root: str | None = None):
        self.current_root = current_root
        self.quarantine_root = quarantine_root
        self.totals_root = totals_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        batch = batch.persist()
        try:
            bad = F.col("report_id").isNull() | F.col("loaded_at").isNull()
            # Batches are numbered per stream, so each stream has a quarantine folder of its own.
            stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex
            rejected = f"{self.quarantine_root}/{stream}"
            if version not in completed_versions(spark, rejected):
                batch.where(bad).write.mode("errorifexists").parquet(new_version_path(rejected, version))
            good = clean_values(batch.where(~bad))
            upsert_reports(spark, self.current_root, good)
            if self.totals_root:
                self.refresh(spark, good.select("report_id").distinct())
        finally:
            batch.unpersist()

    def refresh(self, spark: SparkSession, reports: DataFrame) -> None:
        """Bring the weekly totals up to the current table, in which only ``reports`` changed.

        Totals carry the version number of the table they were taken from,
        which tells where the reports were counted before.
        """
        tables, totals = completed_versions(spark, self.current_root), completed_versions(spark, self.totals_root)
        version, known = max(tables), max(totals, default=None)
        current = read_version(spark, self.current_root, tables[version])
        if known is None:
            fresh = weekly_totals(current)
        else:
            counted = read_version(spark, self.current_root, tables[known])
            checkpoint_root(spark)
            touched = (current.join(reports, "report_id", "left_semi").select(*WEEK_KEYS)
                       .unionByName(counted.join(reports, "report_id", "left_semi").select(*WEEK_KEYS))
                       .distinct().checkpoint())
            months = {r[0] for r in touched.select(month_of_report()).distinct().collect()}
            current = read_version(spark, self.current_root, tables[version], months)
            fresh = refresh_totals(spark.read.schema(TOTALS_SCHEMA).parquet(totals[known]), current, touched)
        fresh.write.mode("errorifexists").parquet(new_version_path(self.totals_root, version))


def start_report_feed(spark: SparkSession, source_dir: str, current_root: str, quarantine_root: str,
                      checkpoint_dir: str, totals_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the feed over ``source_dir`` and process what has arrived (``availableNow``).

    Call again with the same folders after a stop to resume where the
    checkpoint left off.
    """
    reader = spark.readStream.schema(OUTLET_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir).select(*SALES_COLUMNS)
    sink = ReportFeedSink(current_root, quarantine_root, totals_root)
    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The latest completed version under ``root`` (an empty table when none exists yet)."""
    latest = version_before(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)
