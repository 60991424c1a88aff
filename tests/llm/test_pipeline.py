"""The corpus pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once(spark, scratch):
    rng = random.Random(9)
    words = [a + b + c for a in ("ba", "ko", "ri", "ste") for b in ("la", "ner", "mi") for c in ("do", "sh", "ten", "v")]
    # Made-up sentences; document 3 is a copy of document 2, documents 4 and 5 have no word.
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(30)]
    texts[3], texts[4], texts[5] = texts[2], None, ""
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = set(range(30)) - {3, 4, 5}
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
    # Each document starts once: the repeated row of document 7 is gone too.
    assert packed.where("start = 0").count() == len(kept)
    docs.where("false").write.parquet(f"{scratch}/empty/documents.parquet")
    spark.read.parquet(f"{scratch}/labels.parquet").write.parquet(f"{scratch}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").agg(F.count(F.lit(1))).first()[0] == 0
