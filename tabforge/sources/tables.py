"""Declared schemas of the project's tables and a Parquet loader.

Reading with a declared schema skips footer-based schema merging and
makes a drifted delivery fail loudly instead of changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OUTLET_SALES = _schema(
    ("report_id", _B), ("period_start", _TS), ("loaded_at", _TS), ("item_identifier", _S),
    ("item_weight", _D), ("item_fat_content", _S), ("item_visibility", _D), ("item_type", _S),
    ("item_mrp", _D), ("outlet_identifier", _S), ("outlet_establishment_year", _I),
    ("outlet_size", _S), ("outlet_location_type", _S), ("outlet_type", _S), ("item_outlet_sales", _D),
)

LOAN_APPLICATIONS = _schema(
    ("application_id", _B), ("received_at", _TS), ("income", _D), ("age", _D), ("loan", _D),
    ("loan_to_income", _D), ("defaulted", _I),
)

# The thirty biopsy measurements: ten cell-nucleus measures, each as mean,
# standard error and worst value, in that block order.
TUMOR_MEASURES = ["radius", "texture", "perimeter", "area", "smoothness", "compactness",
                  "concavity", "concave_points", "symmetry", "fractal_dimension"]
TUMOR_STATS = ["mean", "se", "worst"]
TUMOR_FEATURES = [f"{m}_{s}" for s in TUMOR_STATS for m in TUMOR_MEASURES]

TUMOR_BIOPSIES = _schema(("id", _B), ("diagnosis", _S), *[(c, _D) for c in TUMOR_FEATURES], ("unnamed_32", _S))

ADMISSION_APPLICANTS = _schema(
    ("serial_no", _B), ("gre_score", _I), ("toefl_score", _I), ("university_rating", _I),
    ("sop", _D), ("lor", _D), ("cgpa", _D), ("research", _I), ("chance_of_admit", _D),
)

PURCHASE_RESPONSES = _schema(
    ("respondent_id", _B), ("age", _I), ("gender", _S), ("education", _S), ("review", _S), ("purchased", _S),
)

FISH_CATCH = _schema(
    ("catch_id", _B), ("species", _S), ("category", _I), ("weight", _D), ("length1", _D),
    ("length2", _D), ("length3", _D), ("height", _D), ("width", _D),
)

PARLOUR_DAYS = _schema(
    ("reading_id", _B), ("shop_code", _S), ("sale_date", _TS), ("temperature", _D), ("revenue", _D),
)

STAFF_RECORDS = _schema(
    ("employee_id", _B), ("name", _S), ("age", _I), ("experience", _I), ("salary", _I), ("department", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "outlet_sales": OUTLET_SALES,
    "loan_applications": LOAN_APPLICATIONS,
    "tumor_biopsies": TUMOR_BIOPSIES,
    "admission_applicants": ADMISSION_APPLICANTS,
    "purchase_responses": PURCHASE_RESPONSES,
    "fish_catch": FISH_CATCH,
    "parlour_days": PARLOUR_DAYS,
    "staff_records": STAFF_RECORDS,
}


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def load_table(spark: SparkSession, table_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet``, with its declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(table_dir, name))
