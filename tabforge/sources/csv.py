"""CSV readers for comma-separated exports.

Four ways to read an export, matching how such files arrive:

* headerless: every line is data, columns ``_c0 … _cN`` as text;
* header: names from the first line, values as text;
* typed: names from the header, types declared (or inferred when no
  schema is given, which costs an extra pass over the file);
* padded: space-aligned files with a byte-order mark; names and cells are
  trimmed and blank cells read as NULL.

Spark splits a large file into ranges read in parallel; only the range at
the start of a file skips the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabforge.operators.relational import normalize_column_names


def _reader(spark: SparkSession, **options):
    r = spark.read.format("csv").option("encoding", "UTF-8").option("mode", "FAILFAST")
    for k, v in options.items():
        r = r.option(k, v)
    return r


def read_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Every line is a row of text columns ``_c0…``; cells keep their spaces; empty cells are NULL."""
    return _reader(spark, header="false", inferSchema="false").load(path)


def read_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Names from the first line, all values as text."""
    return _reader(spark, header="true", inferSchema="false").load(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header plus typed columns; a declared schema avoids the inference pass."""
    if schema is None:
        return _reader(spark, header="true", inferSchema="true").load(path)
    return _reader(spark, header="true", enforceSchema="true").schema(schema).load(path)


def read_padded(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Space-aligned export with a byte-order mark: trim names and cells, blank cells are NULL.

    With a declared schema, types and names come from the schema; without
    one, names come from the (trimmed, BOM-free) header and types are inferred.
    """
    opts = dict(header="true", ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true")
    if schema is None:
        df = _reader(spark, inferSchema="true", **opts).load(path)
        return normalize_column_names(df)
    return _reader(spark, enforceSchema="true", **opts).schema(schema).load(path)
