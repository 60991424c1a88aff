"""Recoding, encoding, indexing, assembling and scaling queries."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import sales_codes as codes
from tabforge.functions.recode import lookup, normalized_text, replace_exact
from tabforge.operators.features import PopulationScaler, TextIndexer, frequency_indexer
from tabforge.operators.models import assembler
from tabforge.sources.tables import TUMOR_FEATURES, load_table

SCALED_SALES_COLUMNS = ["item_weight", "item_visibility", "item_mrp", "outlet_establishment_year"]
CATEGORY_COLUMNS = ["item_fat_content", "item_type", "outlet_size", "outlet_location_type", "outlet_type"]


def _sql_map(mapping: dict, col: str, default: str = "NULL", as_text: bool = False) -> str:
    def fmt(v):
        return f"'{v}'" if as_text else str(v)

    whens = " ".join(f"WHEN {col} = '{k}' THEN {fmt(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {default} END"


def recode_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fat-content spellings folded to their canonical value by exact whole-value match."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.select("report_id", "loaded_at",
                        replace_exact("item_fat_content", codes.FAT_CONTENT_VARIANTS).alias("item_fat_content"))


FAT_CONTENT_RECODED_SQL = f"""
SELECT report_id, loaded_at,
       {_sql_map(codes.FAT_CONTENT_VARIANTS, 'item_fat_content', 'item_fat_content', as_text=True)} AS item_fat_content
FROM outlet_sales
"""


def encode_ordinal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outlet size, location tier and outlet type as their given integer codes."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.select(
        "report_id", "loaded_at",
        lookup("outlet_size", codes.OUTLET_SIZE_CODE, cast="int").alias("size_code"),
        lookup("outlet_location_type", codes.LOCATION_TIER_CODE, cast="int").alias("tier_code"),
        lookup("outlet_type", codes.OUTLET_TYPE_CODE, cast="int").alias("type_code"),
    )


OUTLET_ORDINAL_CODES_SQL = f"""
SELECT report_id, loaded_at,
       {_sql_map(codes.OUTLET_SIZE_CODE, 'outlet_size')}::INTEGER AS size_code,
       {_sql_map(codes.LOCATION_TIER_CODE, 'outlet_location_type')}::INTEGER AS tier_code,
       {_sql_map(codes.OUTLET_TYPE_CODE, 'outlet_type')}::INTEGER AS type_code
FROM outlet_sales
"""


def collapse_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sixteen item types collapsed to three codes (foods 0, household and hygiene 1, others 2)."""
    sales = load_table(spark, table_dir, "outlet_sales")
    return sales.select("report_id", "loaded_at", "item_type",
                        lookup("item_type", codes.ITEM_TYPE_GROUP, cast="int").alias("item_type_code"))


ITEM_TYPE_GROUPS_SQL = f"""
SELECT report_id, loaded_at, item_type, {_sql_map(codes.ITEM_TYPE_GROUP, 'item_type')}::INTEGER AS item_type_code
FROM outlet_sales
"""


def index_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """The purchase answer as a numeric label, most frequent answer 0.0; a NULL label fails."""
    survey = load_table(spark, table_dir, "purchase_responses").select("respondent_id", "purchased")
    model = frequency_indexer(["purchased"], ["label_index"], handle_invalid="error").fit(survey)
    return model.transform(survey).select("respondent_id", "purchased", "label_index")


PURCHASE_LABEL_INDEX_SQL = """
WITH d AS (SELECT purchased, CAST(row_number() OVER (ORDER BY count(*) DESC, purchased) - 1 AS DOUBLE) AS label_index
           FROM purchase_responses GROUP BY purchased)
SELECT r.respondent_id, r.purchased, d.label_index FROM purchase_responses r JOIN d USING (purchased)
"""


def index_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gender, education and review coded by their own frequency dictionaries (NULL gets k)."""
    survey = load_table(spark, table_dir, "purchase_responses").select("respondent_id", "gender", "education", "review")
    answers = frequency_indexer(["gender", "education"], ["gender_index", "education_index"], handle_invalid="keep")
    # Reviews are free text, with as many distinct values as people care to write.
    reviews = TextIndexer(inputCol="review", outputCol="review_index")
    indexed = reviews.fit(survey).transform(answers.fit(survey).transform(survey))
    return indexed.select("respondent_id", "gender_index", "education_index", "review_index")


def _index_sql(c: str) -> str:
    return f"""(SELECT {c}, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS idx
     FROM purchase_responses WHERE {c} IS NOT NULL GROUP BY {c})"""


SURVEY_CATEGORY_INDEXES_SQL = f"""
SELECT r.respondent_id,
       coalesce(g.idx, (SELECT count(DISTINCT gender) FROM purchase_responses)) AS gender_index,
       coalesce(e.idx, (SELECT count(DISTINCT education) FROM purchase_responses)) AS education_index,
       coalesce(v.idx, (SELECT count(DISTINCT review) FROM purchase_responses)) AS review_index
FROM purchase_responses r
LEFT JOIN {_index_sql('gender')} g ON r.gender = g.gender
LEFT JOIN {_index_sql('education')} e ON r.education = e.education
LEFT JOIN {_index_sql('review')} v ON r.review = v.review
"""


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The thirty biopsy measurements of each row packed, in order, into one vector."""
    biopsies = load_table(spark, table_dir, "tumor_biopsies")
    packed = assembler(TUMOR_FEATURES).transform(biopsies)
    return packed.select("id", "diagnosis", vector_to_array("features").alias("features"))


BIOPSY_FEATURE_ARRAYS_SQL = f"""
SELECT id, diagnosis, [{', '.join(TUMOR_FEATURES)}]::DOUBLE[] AS features FROM tumor_biopsies
"""


def standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weight, visibility, price and opening year replaced by population z-scores."""
    sales = load_table(spark, table_dir, "outlet_sales")
    outs = [f"{c}_z" for c in SCALED_SALES_COLUMNS]
    model = PopulationScaler(inputCols=SCALED_SALES_COLUMNS, outputCols=outs).fit(sales)
    return model.transform(sales).select("report_id", "loaded_at", *outs)


def _z_sql(c: str) -> str:
    v = f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN s.sd_{c} = 0 THEN 0.0 "
            f"ELSE ({v} - s.m_{c}) / s.sd_{c} END AS {c}_z")


def _stat_sql(c: str) -> str:
    v = f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
    return f"avg({v}) AS m_{c}, stddev_pop({v}) AS sd_{c}"


SALES_Z_SCORES_SQL = f"""
SELECT report_id, loaded_at, {', '.join(_z_sql(c) for c in SCALED_SALES_COLUMNS)}
FROM outlet_sales, (SELECT {', '.join(_stat_sql(c) for c in SCALED_SALES_COLUMNS)} FROM outlet_sales) s
"""


def coded_categories(df: DataFrame) -> dict:
    """Text codes of the five sales category columns; unmapped values stay as stored."""
    return {
        "item_fat_content": F.coalesce(lookup(normalized_text("item_fat_content"), codes.FAT_CODE, cast="string"),
                                       F.col("item_fat_content")),
        "item_type": F.coalesce(lookup("item_type", {k: v for k, v in codes.ITEM_TYPE_GROUP.items() if v != 0},
                                       cast="string"), F.when(F.col("item_type").isNotNull(), F.lit("0"))),
        "outlet_size": F.coalesce(lookup("outlet_size", codes.OUTLET_SIZE_CODE, cast="string"), F.col("outlet_size")),
        "outlet_location_type": F.coalesce(lookup("outlet_location_type", codes.LOCATION_TIER_CODE, cast="string"),
                                           F.col("outlet_location_type")),
        "outlet_type": F.coalesce(lookup("outlet_type", codes.OUTLET_TYPE_CODE, cast="string"), F.col("outlet_type")),
    }


def category_counts_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of each category value before ('raw') and after ('coded') recoding, per column.

    All ten (column, stage) pairs are counted by one grouped aggregate over
    an exploded projection, partially aggregated before the shuffle.
    """
    sales = load_table(spark, table_dir, "outlet_sales").select(*CATEGORY_COLUMNS)
    coded = coded_categories(sales)
    entries = []
    for c in CATEGORY_COLUMNS:
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit("raw").alias("stage"), F.col(c).alias("value")))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit("coded").alias("stage"),
                                coded[c].alias("value")))
    long = sales.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return long.groupBy("column_name", "stage", "value").agg(F.count(F.lit(1)).alias("count"))


def _coded_sql(c: str) -> str:
    if c == "item_fat_content":
        return f"coalesce({_sql_map(codes.FAT_CODE, 'lower(trim(item_fat_content))')}::VARCHAR, item_fat_content)"
    if c == "item_type":
        groups = {k: v for k, v in codes.ITEM_TYPE_GROUP.items() if v != 0}
        return f"coalesce({_sql_map(groups, 'item_type')}::VARCHAR, CASE WHEN item_type IS NOT NULL THEN '0' END)"
    m = {"outlet_size": codes.OUTLET_SIZE_CODE, "outlet_location_type": codes.LOCATION_TIER_CODE,
         "outlet_type": codes.OUTLET_TYPE_CODE}[c]
    return f"coalesce({_sql_map(m, c)}::VARCHAR, {c})"


CATEGORY_COUNTS_BEFORE_AFTER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'raw' AS stage, {c} AS value, CAST(count(*) AS BIGINT) AS count "
    f"FROM outlet_sales GROUP BY {c}\nUNION ALL\n"
    f"SELECT '{c}', 'coded', v, CAST(count(*) AS BIGINT) FROM (SELECT {_coded_sql(c)} AS v FROM outlet_sales) GROUP BY v"
    for c in CATEGORY_COLUMNS
)
