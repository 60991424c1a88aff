"""Token counts of documents in flat token files that have no index.

A flat file is a plain sequence of ids in which one id ends every document.
Files are cut into blocks of equal size; each task searches its blocks for
that id with one vectorised comparison.  A prefix scan over the small block
summaries then tells how many documents end before a block and where the
document that enters it began, which joins the pieces of documents that
cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import open_store
from tabforge.session import scratch_path

BLOCK_TOKENS = 4_000_000
BLOCK_SCHEMA = "path string, block long, first long, n_tokens long, ends array<long>"


def _scan(batches: Iterable[pa.RecordBatch], separator: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, inner = open_store(row["path"])
            with store.open_input_file(inner) as file:
                data = file.read_at(row["n_tokens"] * id_bytes, row["first"] * id_bytes)
            ends = row["first"] + np.flatnonzero(np.frombuffer(data, f"<u{id_bytes}") == separator)
            yield pa.RecordBatch.from_pydict({k: [row[k]] for k in ("path", "block", "first", "n_tokens")}
                                             | {"ends": pa.array([ends], pa.list_(pa.int64()))})


def count_tokens(files: DataFrame, separator: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of flat token files: ``path, ordinal, start, n_tokens, complete``.

    ``files`` has ``path`` and ``n_bytes``.  ``ordinal`` numbers a file's
    documents from 0, ``start`` is the place of the first id in the file and
    ``n_tokens`` counts the ids with the separator.  Two separators in a row
    enclose a document of one id.  Ids after the last separator are a
    document that is not ``complete``.  An empty file has no documents; a
    size that is no multiple of ``id_bytes`` raises an error when the count
    runs.  A path listed twice is counted once.
    """
    spark = files.sparkSession
    size = F.when(F.col("n_bytes") % id_bytes == 0, F.col("n_bytes") / id_bytes).otherwise(
        F.raise_error(F.concat(F.lit("broken token file "), F.col("path")))).cast("long")
    blocks = (files.select("path", size.alias("size")).where("size > 0").distinct()
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_tokens))))
              .select("path", "block", (F.col("block") * block_tokens).alias("first"),
                      F.least(F.lit(block_tokens), F.col("size") - F.col("block") * block_tokens).alias("n_tokens"))
              # A stated number of partitions keeps these small rows from being merged into one task.
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "block"))
    written = scratch_path(spark, "separators")
    blocks.mapInArrow(partial(_scan, separator=separator, id_bytes=id_bytes), BLOCK_SCHEMA).write.parquet(written)
    found = spark.read.schema(BLOCK_SCHEMA).parquet(written)

    # The scan runs over one small row per block; the positions join it afterwards.
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"),
                            (F.col("first") + F.col("n_tokens")).alias("stop"))
               .select("path", "block", "stop",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ordinal"),
                       F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("start"),
                       F.lead("block").over(order).isNull().alias("is_last"),
                       F.coalesce(F.max("last").over(order) + 1, F.lit(0)).alias("tail")))
    ended = (found.select("path", "block", "ends").join(carried, ["path", "block"])
             .select("path", "ordinal", "start", "ends", F.posexplode("ends").alias("at", "stop"))
             .select("path", (F.col("ordinal") + F.col("at")).alias("ordinal"),
                     F.when(F.col("at") == 0, F.col("start"))
                     .otherwise(F.try_element_at("ends", F.col("at")) + 1).alias("start"), "stop")
             .select("path", "ordinal", "start", (F.col("stop") + 1 - F.col("start")).alias("n_tokens"),
                     F.lit(True).alias("complete")))
    counts = found.groupBy("path").agg(F.sum(F.size("ends")).alias("ordinal"))
    rest = (carried.where("is_last and tail < stop").join(counts.withColumnRenamed("ordinal", "n"), "path")
            .select("path", F.col("n").alias("ordinal"), F.col("tail").alias("start"),
                    (F.col("stop") - F.col("tail")).alias("n_tokens"), F.lit(False).alias("complete")))
    return ended.unionByName(rest)
