"""Raw exports: types found in the data, repaired headers, and the ways of reading without a declared schema."""

from __future__ import annotations

import os

import pytest

from tabforge.operators.relational import normalize_column_names
from tabforge.sources.csv import read_padded, read_typed
from tabforge.sources.discovery import load_exports, read_cells


def write(folder: str, name: str, *files: str) -> str:
    os.makedirs(f"{folder}/{name}")
    for i, text in enumerate(files):
        with open(f"{folder}/{name}/part-{i}.csv", "w", encoding="utf-8") as f:
            f.write("﻿" + text)
    return f"{folder}/{name}"


def test_the_narrowest_type_that_fits_every_value(spark, scratch):
    header = " id , big count, price ,seen at,note,mixed,empty,nan\n"
    path = write(scratch, "raw",
                 header + ' 1 , 2147483648 , 1 , 2024-01-01 10:00:00.000001 ," a, ""b"" ", 1 ,  , NaN \n',
                 header + ' -2 , 3 , 1.5e-3 ,  ,"two\nlines", 2024-01-01 10:00:00 ,,\n , , , 2024-02-01 00:00:00.5, 12D ,,,\n')
    found = load_exports(spark, {"raw": path}, f"{scratch}/tables").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "id", "int", 2), (2, "big_count", "bigint", 2), (3, "price", "double", 2), (4, "seen_at", "timestamp", 2),
        (5, "note", "string", 3), (6, "mixed", "string", 2), (7, "empty", "string", 0), (8, "nan", "double", 1)]
    table = spark.read.parquet(f"{scratch}/tables/raw")
    assert [t for _, t in table.dtypes] == ["int", "bigint", "double", "timestamp_ntz", "string", "string", "string", "double"]
    assert {(r.id, r.note) for r in table.collect()} == {(1, 'a, "b"'), (-2, "two\nlines"), (None, "12D")}


def test_headers_that_collide_after_repair_are_an_error(spark, scratch):
    path = write(scratch, "twice", "a b, a_b \n1,2\n")
    with pytest.raises(ValueError, match="a_b"):
        read_cells(spark, path)
    with pytest.raises(ValueError, match="a_b"):
        normalize_column_names(spark.createDataFrame([(1, 2)], ["a b", " a_b"]))


def test_typed_and_padded_files_without_a_declared_schema(spark, scratch):
    path = write(scratch, "plain", "name,age,pay\nAda,36,1.5\nBob,,2\n")
    typed = read_typed(spark, path)
    assert typed.dtypes == [("name", "string"), ("age", "int"), ("pay", "double")]
    path = write(scratch, "padded", "full name , age \nAda       , 36  \nBob       ,     \n")
    padded = read_padded(spark, path)
    assert padded.dtypes == [("full_name", "string"), ("age", "int")]
    assert sorted(map(tuple, padded.collect())) == [("Ada", 36), ("Bob", None)]
