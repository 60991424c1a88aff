"""Raw comma-separated exports of unknown layout: find names and types, and write typed tables.

Every cell is read as text.  One pass over an export counts, for each
column, the present values and tells the narrowest type that fits all of
them; a second pass writes the table with those types.  No sample decides,
so a single odd value deep in a large file can't break the typed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.relational import normalize_column_names

# Column types from the narrowest to the widest; each number type holds the ones before it.
NUMBERS = ["int", "bigint", "double"]
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
# Exports that are read at the same time.
LOADS_AT_ONCE = 4
# White space that is trimmed from cells.
BLANKS = " \t\r\n"

SCHEMA = "table_name string, position int, column_name string, data_type string, n_present bigint"


def read_cells(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """An export's files as text columns with repaired names; blank cells are NULL.

    Names come from the header lines: a byte-order mark and outer spaces are
    removed and inner spaces become '_'.  Two columns that then share a name
    are an error.  ``multi_line`` allows line breaks inside quotes, for
    which a file is read by one task; files known to have none can be split.
    """
    # Names that differ only in case are columns of their own until the repaired names are compared.
    cells = (spark.read.option("header", "true").option("multiLine", str(multi_line).lower()).option("escape", '"')
             .option("encoding", "UTF-8").option("mode", "FAILFAST").option("maxCharsPerColumn", "-1").csv(path))
    cells = normalize_column_names(cells)
    trimmed = {c: F.btrim(F.col(f"`{c}`"), F.lit(BLANKS)) for c in cells.columns}
    return cells.select(*[F.when(v != "", v).alias(c) for c, v in trimmed.items()])


def _number_rank(cell: Column) -> Column:
    """Place in NUMBERS of the narrowest number type that holds the cell; past its end if none does."""
    whole = cell.rlike(WHOLE)
    return (F.when(whole & cell.try_cast("int").isNotNull(), 0).when(whole & cell.try_cast("bigint").isNotNull(), 1)
            .when(cell.rlike(DECIMAL), 2).otherwise(len(NUMBERS)))


def find_types(cells: DataFrame) -> list[tuple[str, str, int]]:
    """``(name, type, present values)`` of every text column, from one aggregate over all rows.

    A column without values is text.
    """
    found = []
    for i, c in enumerate(cells.columns):
        cell = F.col(f"`{c}`")
        time = cell.rlike(TIMESTAMP) & cell.try_cast("timestamp_ntz").isNotNull()
        found += [F.count(cell).alias(f"n{i}"), F.max(F.when(cell.isNotNull(), _number_rank(cell))).alias(f"number{i}"),
                  F.min(F.when(cell.isNotNull(), time)).alias(f"time{i}")]
    row = cells.agg(*found).first()
    types = []
    for i, c in enumerate(cells.columns):
        rank = row[f"number{i}"]
        kind = "string" if rank is None else NUMBERS[rank] if rank < len(NUMBERS) else "timestamp" if row[f"time{i}"] else "string"
        types.append((c, kind, row[f"n{i}"]))
    return types


def load_export(spark: SparkSession, name: str, path: str | Sequence[str], output_path: str,
                multi_line: bool = True) -> list[tuple[str, int, str, str, int]]:
    """Write an export as a typed Parquet table to the new folder ``output_path``; returns its rows of the report."""
    cells = read_cells(spark, path, multi_line)
    types = find_types(cells)
    stored = {"timestamp": "timestamp_ntz"}
    typed = cells.select(*[F.col(f"`{c}`").cast(stored.get(kind, kind)).alias(c) for c, kind, _ in types])
    typed.write.mode("errorifexists").parquet(output_path)
    return [(name, i, c, kind, n) for i, (c, kind, n) in enumerate(types, 1)]


def load_exports(spark: SparkSession, exports: dict[str, str], output_dir: str, multi_line: bool = True) -> DataFrame:
    """Write every export (name to path) as a typed table ``output_dir/<name>`` and report the schemas found."""
    load = lambda item: load_export(spark, *item, f"{output_dir}/{item[0]}", multi_line)
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        return spark.createDataFrame([row for rows in pool.map(load, exports.items()) for row in rows], SCHEMA)
