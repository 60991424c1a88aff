"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch keeps the ``k`` smallest hashes of a text's word shingles.  Two
sketches tell how alike the shingle sets are, how much of one the other
contains and how many shingles there are; sketches of a text's parts merge
into the sketch of the whole.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.words import shingle_hashes, word_hashes, words

SKETCH_SIZE = 256
SHINGLE_WORDS = 5
HASHES = float(1 << 64)


def with_sketch(df: DataFrame, text_column: str, name: str, k: int = SKETCH_SIZE,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the sketch of a text column: up to ``k`` distinct hashes in ascending order.

    A text with fewer words than a shingle has one shingle of all of them; a
    NULL, empty or blank text has an empty sketch.
    """
    hashes = f"{name}_word_hashes"
    all_words = F.xxhash64(F.col(hashes))
    shingles = (F.when(F.size(hashes) >= shingle_words, shingle_hashes(F.col(hashes), shingle_words))
                .when(F.size(hashes) > 0, F.array(all_words)).otherwise(F.array().cast("array<bigint>")))
    return (df.withColumn(hashes, word_hashes(words(F.col(text_column))))
            .withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)).drop(hashes))


def sketch_text(sketch: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of two texts; 1 for two texts without any."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.greatest(F.size(union), F.lit(1)))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = F.get(sketch, F.lit(k - 1)).cast("double") / HASHES + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    common = resemblance(a, b, k) * distinct_shingles(union, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / F.greatest(distinct_shingles(a, k), F.lit(1.0))))


def merge_sketches(parts: DataFrame, key: str, sketch: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per ``key`` from the sketches of its parts, as if taken from all shingles at once.

    Every task first keeps the ``k`` smallest hashes of each key, so a key
    with very many parts moves little.  A NULL key is a key of its own.
    """
    hashes = parts.select(F.col(key).alias("merged_key"), F.explode_outer(sketch).alias("h"))
    rank = F.dense_rank().over(Window.partitionBy("merged_key").orderBy("h"))
    least = hashes.withColumn("at", rank).where(F.col("at") <= k + 1)
    merged = least.groupBy("merged_key").agg(F.slice(F.sort_array(F.collect_set("h")), 1, k).alias(sketch))
    return merged.withColumnRenamed("merged_key", key)
