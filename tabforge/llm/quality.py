"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Every rule measures one fault of a text and has a ladder of cutoffs from
lenient to strict; level by level, a document is rejected when any of its
measures exceeds the level's cutoff.  On labelled documents, an exact
binomial test tells for each stratum and level whether the share of good
documents that it would reject is below the allowed risk.  A stratum's levels
are tested from lenient to strict up to the first failure, and the last one
that passed is used.  In this fixed order the levels share one error
probability, so the stated one is divided among the strata only
(Bonferroni's correction).  A stratum without enough labelled documents to
prove any level rejects nothing beyond the basic rules.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.words import BLANKS, shingle_hashes, word_hashes, words
from tabforge.session import scratch_path

RISK = 0.01
ERROR = 0.05
# Cutoffs of each measure, from lenient to strict; a document is rejected above them.
LADDERS = {
    "symbols_per_word": [2.0, 1.5, 1.2, 1.0, 0.8, 0.6, 0.4, 0.3],
    "exclamations_per_word": [1.5, 1.2, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3],
    "word_length": [40.0, 30.0, 25.0, 22.0, 20.0, 18.0, 16.0, 15.0],
}
LEVELS = len(LADDERS["word_length"])
MIN_WORDS = 10
WINDOW = 5


def measure(docs: DataFrame, text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """``row, stratum`` and the measures of each document; ``row`` holds all columns of ``docs``.

    ``level`` is the most lenient level that rejects the document, or NULL.
    A NULL text has no words.
    """
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    df = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
          .select("row", F.coalesce(F.col("row")[stratum_column].cast("string"), F.lit("")).alias("stratum"),
                  text.alias("text"), words(text).alias("words"), lines.alias("lines"))
          .select("row", "stratum", "text", "lines", F.size("words").cast("long").alias("n_words"),
                  F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                  word_hashes(F.col("words")).alias("hashes"))
          .withColumn("windows", shingle_hashes(F.col("hashes"), WINDOW)))
    # Equal windows become neighbours by sorting; only texts that have any are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("ordered", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    ordered = F.col("ordered")
    places = F.transform(F.filter(ordered, lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
                                  | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False))), lambda x: x["at"])
    df = df.withColumn("places", F.sort_array(places))
    spans = F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.get(F.col("places"), i + 1) - at))
    covered = F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))
    count = lambda mark: F.char_length("text") - F.char_length(F.replace("text", F.lit(mark)))
    symbols = sum((count(s) for s in "*$%&|<>"), count("#"))
    df = df.select("row", "stratum", "n_words", "word_chars", symbols.cast("long").alias("n_symbols"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.size("lines").alias("n_lines"), count("!").alias("n_exclamations"),
                   covered.alias("n_repeat_words"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    measures = {"symbols_per_word": share("n_symbols", "n_words"),
                "exclamations_per_word": share("n_exclamations", "n_words"),
                "repeated_lines": share("n_dup_lines", "n_lines"),
                "word_length": share("word_chars", "n_words")}
    df = df.withColumns(measures)
    level: Column | None = None
    for at in range(LEVELS):
        above = F.lit(False)
        for name, ladder in LADDERS.items():
            above = above | (F.col(name) > ladder[at])
        level = F.when(above, at) if level is None else level.when(above, at)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Filters on the result stay above a generator; further down they would repeat the array work for every element.
    names = ["stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "level",
             *measures]
    df = df.withColumns({"base_failed": failed, "level": level})
    return df.select("row", F.inline(F.array(F.struct(*names))))


def _log_factorial(n: Column) -> Column:
    """Exact up to 20, then Stirling's series, which there is right to 12 digits."""
    x = F.greatest(n, F.lit(21)).cast("double")
    series = (x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(x: Column, n: Column, p: float) -> Column:
    """Probability of at most ``x`` successes in ``n`` trials of chance ``p``; 1 where ``x`` is not below the mean.

    Adds the terms from the largest down; those beyond twenty standard
    deviations are too small to count.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(x) - _log_factorial(n - x)
                  + x * F.log(F.lit(p)) + (n - x) * F.log(F.lit(1 - p)))
    last = F.least(x, F.ceil(20 * F.sqrt(n * p)) + 20).cast("long")
    terms = F.aggregate(
        F.sequence(F.lit(0).cast("long"), last), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct((acc["term"] * (x - i) * (1 - p) / ((n - x + i + 1) * p)).alias("term"),
                                (acc["total"] + acc["term"]).alias("total")),
        lambda acc: acc["total"])
    return F.when(x < n * p, first * terms).otherwise(1.0)


def certified_levels(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                     label_column: str = "quality", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum, strictest``: for each stratum the strictest level proven to reject few good documents.

    ``labels`` mark good documents with 1; rows whose id or label is NULL do
    not count, nor do good documents that the basic rules reject.  Strata in
    which no level is proven are absent.  The table is stored, so that later
    plans know its size: a stratum in it has hundreds of labelled documents.
    """
    spark = measured.sparkSession
    good = labels.where(F.col(label_column) == 1).select(F.col(id_column).alias("labelled")).distinct()
    counts = (measured.where("not base_failed").select("stratum", "level", F.col("row")[id_column].alias("labelled"))
              .join(good, "labelled").groupBy("stratum")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.array(*[F.count_if(F.col("level") <= at) for at in range(LEVELS)]).alias("rejected")))
    stored = scratch_path(spark, "quality-counts")
    counts.write.parquet(stored)
    counts = spark.read.schema(counts.schema).parquet(stored)
    strata = max(counts.count(), 1)
    passes = binomial_tail(F.col("rejected"), F.col("n"), risk) <= error / strata
    levels = (counts.select("stratum", "n", F.posexplode("rejected").alias("level", "rejected"))
              .groupBy("stratum").agg((F.coalesce(F.min(F.when(~passes, F.col("level"))), F.lit(LEVELS)) - 1).alias("strictest"))
              .where("strictest >= 0"))
    stored = scratch_path(spark, "quality-levels")
    levels.write.parquet(stored)
    return spark.read.schema(levels.schema).parquet(stored)


def judge(measured: DataFrame, levels: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false where the basic rules or the stratum's strictest proven level reject."""
    passes = F.coalesce(F.col("level") > F.col("strictest"), F.lit(True))
    return measured.join(levels, "stratum", "left").withColumn("kept", ~F.col("base_failed") & passes)


def quality_report(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   stratum_column: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    A NULL or empty text has no words and fails the basic rules; repeated
    rows are judged each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    measured = measure(docs.select(id_column, text_column, stratum_column), text_column, stratum_column)
    measured = measured.withColumn("row", F.struct(F.col("row")[id_column].alias(id_column)))
    stored = scratch_path(spark, "quality-measures")
    measured.write.parquet(stored)
    measured = spark.read.schema(measured.schema).parquet(stored)
    levels = certified_levels(measured, labels, id_column, risk=risk, error=error)
    return judge(measured, levels).select(
        F.col("row")[id_column].alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "stratum", *LADDERS)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     stratum_column: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The rows of ``docs`` that are kept, with all of their columns.

    Texts are measured once for the proof and once for the verdict, so they
    are neither shuffled nor stored.
    """
    levels = certified_levels(measure(docs.select(id_column, text_column, stratum_column), text_column, stratum_column),
                              labels, id_column, risk=risk, error=error)
    return judge(measure(docs, text_column, stratum_column), levels).where("kept").select("row.*")
