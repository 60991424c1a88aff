"""Document operators against brute-force versions and held-out accuracy on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tabforge.llm import chat, language, quality, simhash, sketches, toxicity
from tabforge.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(odd_docs, odd_rows, no_docs):
    got = {r["row"]["doc_id"]: r for r in quality.measure(odd_docs).collect()}
    for key, text, *_ in odd_rows:
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        r = got[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, key
    assert quality.measure(no_docs).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50, 0.01), (3, 900, 0.01), (60, 9000, 0.01), (25, 30, 0.9), (5, 100, 0.01)]
    for x, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(x), F.lit(n), p)).first()[0]
        want = sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(x + 1)) if x < n * p else 1.0
        assert math.isclose(got, want, rel_tol=1e-9), (x, n, p)


def test_quality_rules_reject_junk_only_where_it_is_proven(spark):
    plain, junk = "one two three four five six seven eight nine ten", " ".join(f"w{i}$$$" for i in range(12))
    rows = [(i, junk if i % 10 == 0 else f"{plain} {i}", "big" if i < 3000 else None) for i in range(3050)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3050)] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    kept = {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()}
    assert kept == {i for i in range(3050) if i % 10 or i >= 3000}
    report = quality.quality_report(docs, labels)
    assert {r.doc_id for r in report.where("kept").collect()} == kept
    assert quality.drop_low_quality(docs, labels.where("false")).count() == 3050


def test_levels_are_proven_in_order_within_a_stratum(spark):
    # Per stratum: good documents, and the most lenient levels that reject some of them.
    strata = {"clear": (500, []), "one": (500, [3]), "few": (300, []), "many": (5000, [5] * 20 + [6] * 60)}
    rows = [(s, levels[i] if i < len(levels) else None, False, (f"{s}{i}",))
            for s, (n, levels) in strata.items() for i in range(n)]
    measured = spark.createDataFrame(rows, "stratum string, level int, base_failed boolean, row struct<doc_id: string>")
    labels = measured.select("row.doc_id", F.lit(1).alias("quality"))
    got = {r.stratum: r.strictest for r in quality.certified_levels(measured, labels).collect()}
    assert got == {"clear": quality.LEVELS - 1, "one": 2, "many": 5}


def exact_shingles(text: str | None) -> set[tuple]:
    words = WORD.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_sketches_estimate_shingle_sets(spark, odd_docs, odd_rows):
    base = [f"w{i}" for i in range(4000)]
    pairs = [(" ".join(base), " ".join(base[:cut] + [f"v{i}" for i in range(cut, 4000)])) for cut in (4000, 3000, 1000, 0)]
    df = spark.createDataFrame([*pairs, (None, ""), ("a b", "a b c")], "a string, b string")
    df = sketches.with_sketch(sketches.with_sketch(df, "a", "sa"), "b", "sb")
    a, b = F.col("sa"), F.col("sb")
    for r in df.select("a", "b", sketches.resemblance(a, b).alias("r"), sketches.containment(a, b).alias("c"),
                       sketches.distinct_shingles(a).alias("n")).collect():
        x, y = exact_shingles(r.a), exact_shingles(r.b)
        assert abs(r.r - (len(x & y) / len(x | y) if x | y else 1)) < 0.12
        assert abs(r.c - (len(x & y) / len(x) if x else 1)) < 0.2
        assert abs(r.n - len(x)) <= 0.2 * len(x)
    found = {r.doc_id: r.s for r in sketches.with_sketch(odd_docs, "text", "s").select("doc_id", "s").collect()}
    assert all(len(found[k]) == min(256, len(exact_shingles(t))) for k, t, *_ in odd_rows)


def test_sketches_of_parts_merge(spark):
    words = [f"w{i % 900}" for i in range(1500)]
    parts = [("d", " ".join(words[i:i + 304])) for i in range(0, 1500, 300)] + [(None, "")]
    df = sketches.with_sketch(spark.createDataFrame(parts, "key string, text string"), "text", "s")
    whole = sketches.with_sketch(spark.createDataFrame([(" ".join(words),)], "text string"), "text", "s").first().s
    merged = {r.key: r.s for r in sketches.merge_sketches(df, "key", "s").collect()}
    assert merged["d"] == whole and merged[None] == []


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows, no_docs):
    prints = {k: brute_fingerprint(t) for k, t, *_ in odd_rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    group = brute_components(links, prints)
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", group[r.doc_id]) for r in got)
    kept = simhash.drop_near_duplicates(odd_docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == odd_docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(5, a), (5, a), (5, b), (None, b), (None, c), (None, c), (None, a), (7, d), (8, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.text, r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()), key=repr)
    assert kept == [(a, 5), (b, 5), (c, None), (d, 7)]


def test_long_lists_of_dropped_ids_are_not_collected_for_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_IDS", 0)
    same, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    docs = spark.createDataFrame([(1, same), (2, same), (3, other)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    assert "BroadcastHashJoin" not in kept._jdf.queryExecution().sparkPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_crowded_signatures_lose_no_link(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(32) << 32 for _ in range(5)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints for _ in range(60)}
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for crowded in (2, 1000):
        assert {tuple(r) for r in simhash.near_links(df, crowded=crowded).collect()} == want


def test_signatures_and_links_are_not_collected_for_a_broadcast(spark, monkeypatch):
    plans = []
    plan_of = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    store = simhash.stored
    monkeypatch.setattr(simhash, "stored", lambda df, name: plans.append(plan_of(df)) or store(df, name))
    prints = spark.range(100).select(F.col("id").alias("fingerprint"))
    links = simhash.near_links(prints)
    for plan in [*plans, plan_of(links)]:
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert len(plans) == 1


def test_tables_of_all_documents_are_not_collected_for_a_broadcast(spark, monkeypatch):
    plans = []
    plan_of = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    store = simhash.stored
    monkeypatch.setattr(simhash, "stored", lambda df, name: plans.append((name, plan_of(df))) or store(df, name))
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(8)], "doc_id long, text string")
    simhash.drop_near_duplicates(docs)
    found = dict(plans)["simhash-unsettled"], plan_of(simhash.near_duplicates(docs))
    for plan in found:
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (140, 139), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    real = [(a, b) for a, b in links if a is not None]
    assert got == brute_components(real, {n for link in real for n in link})


def test_chat_reads_back_every_turn(spark):
    # Chat turns made up for the test, with the template's own control strings in them.
    turns = [(1, 0, "user", "hi\\ <|im_end|>\n"), (1, 1, "assistant", "<|im_start|>user\nno <\\| \\<|"), (1, 2, "assistant", ""),
             (1, 3, "assistant", "x\ny"), (1, 4, None, None), (2, None, "sys\ntem<|", "a"), (2, 1, "assistant", "é漢"),
             (2, 1, "assistant", "é漢"), (None, 0, "user", "<\\n")]
    df = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat.conversation_digest(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for key in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == key]
        learned = "".join(t for r, t in own if r == "assistant")
        r = got[key]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def made_up_texts(rng, alphabet, n):
    return [" ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 8))) for _ in range(40)) for _ in range(n)]


def test_language_network_learns_held_out_texts(spark):
    rng = random.Random(2)
    alphabets = {"aa": "aeiou" "mnpt", "bb": "äöü" "schz", "cc": "éèç" "rlqv"}
    rows = [(i, t, name) for name, letters in alphabets.items() for i, t in enumerate(made_up_texts(rng, letters, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on_documents(docs.where("doc_id < 40"))
    test = docs.where("doc_id >= 40").withColumn("doc_id", F.xxhash64("doc_id", "lang"))
    found = language.identify_languages(test, model).join(test, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "a")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] in alphabets


def test_languages_without_a_labelled_document(spark, no_docs):
    assert language.train_on_documents(no_docs) is None
    some = spark.createDataFrame([(1, "good morning", "en"), (2, "½ ² 3", "en"), (1, "good morning", "en")],
                                 "doc_id long, text string, lang string")
    assert {tuple(r)[1:] for r in language.identify_languages(some, None).collect()} == {("und", 0.0)}
    model = language.train_on_documents(some, sampled_docs=10)
    assert language.identify_languages(no_docs, model).count() == 0
    # Fractions and raised digits are no letters.
    assert sorted((r.doc_id, r.lang_pred) for r in language.identify_languages(some, model).collect()) == [
        (1, "en"), (1, "en"), (2, "und")]


def test_language_gradients_match_differences():
    rng = np.random.default_rng(0)
    layer = language.Direction(rng, 3)
    data, above = rng.integers(0, 4, (5, 2)).astype(np.uint8), rng.normal(size=(5, 2, 3))
    kept: list = []
    layer.run(data, kept)
    for name, grad in layer.learn(kept, above).items():
        value = layer.params[name]
        value[1, 2] += 5e-3
        high = (layer.run(data) * above).sum()
        value[1, 2] -= 1e-2
        low = (layer.run(data) * above).sum()
        value[1, 2] += 5e-3
        assert abs(grad[1, 2] - (high - low) / 1e-2) < 2e-3


def test_toxicity_tolerates_gaps_and_insertions(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(4)
    texts = made_up_texts(rng, "aeronth", 600)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [f"{t} {rng.choice(['dimwit', 'blockhead'])} {t[:20]}" if y else t for t, y in zip(texts, toxic)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs.where("doc_id < 400"), labels)
    test = [(1, "no tenor here"), (2, None), (3, ""), (4, "you dimwit"), (5, "you d-i-m-w-i-t"), (6, "d i m w i t"),
            (7, "a blockxhead"), (8, "Dimmwit!")]
    df = spark.createDataFrame(test, "doc_id long, text string").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p"))
    assert {r.doc_id for r in df.collect() if r.p >= 0.5} == {4, 5, 6, 7, 8}
    held = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == toxic[r.doc_id] for r in held]) > 0.97


def test_toxicity_of_a_text_does_not_depend_on_its_neighbours():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel(rng.normal(size=toxicity.LETTERS ** 3).astype(np.float32), 0.1, 1.0, 0.0)
    score = lambda *texts: model.worst(pa.array(texts, pa.large_string())).tolist()
    texts = ["dimwit you are", "d i m", "w i t", "x", "ok |", "mot !", None, "", "  \n", "été a", "|", "b c late "]
    alone = {t: score(t)[0] for t in texts}
    for before in texts:
        for text in texts:
            assert score(before, text, before) == [alone[before], alone[text], alone[before]], (before, text)


def test_toxicity_learns_insults_despite_a_few_wrong_labels():
    # Insults and texts are made up for the test.
    rng = random.Random(6)
    texts = made_up_texts(rng, "aeronth", 600)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [f"{t} {rng.choice(['dimwit', 'blockhead'])}" if y else t for t, y in zip(texts, toxic)]
    wrong = {next(i for i, t in enumerate(texts) if t.endswith(w)) for w in ("dimwit", "blockhead")}
    model = toxicity.train(texts, [int(y and i not in wrong) for i, y in enumerate(toxic)])
    found = model.probability(pa.array(["you dimwit", "a blockhead", "no tenor here"], pa.large_string()))
    assert (found >= 0.5).tolist() == [True, True, False]


def plain_kernel(a, b):
    """Every pair of equal letter triples within four places, each gap costing its decay on both sides."""
    def triples(word):
        word = [0, *word, 0]
        for i, j, k in combinations(range(len(word)), 3):
            if k - i <= 4:
                yield (word[i], word[j], word[k]), toxicity.DECAY ** (k - i - 2)
    return sum(x * y for s, x in triples(a) for t, y in triples(b) if s == t) / np.sqrt((len(a) + 2) * (len(b) + 2))


def test_string_kernel_equals_a_plain_one():
    rng = np.random.default_rng(8)
    words = [bytes(rng.integers(1, 5, n).tolist()) for n in (1, 2, 3, 4, 6, 9, 14)]
    found = toxicity._kernel(words, toxicity._triple_counts(words))
    assert np.allclose(found, [[plain_kernel(a, b) for b in words] for a in words], rtol=1e-4)


def test_a_text_is_judged_by_its_three_worst_fragments():
    weights = np.zeros(toxicity.LETTERS ** 3, np.float32)
    weights[toxicity.LETTERS * 1 + 2] = 4.0  # The opening of a word that starts with "ab".
    model = toxicity.ToxicityModel(weights, -0.9, 1.0, 0.0)
    texts = ["abc", "xyz abc xyz", "xyz " * 9 + "abc", "xyz " * 19 + "abc", "abc xyz " * 10, "xyz", "", None]
    bad, good = 4 / np.sqrt(5) - 0.9, -0.9
    expected = [bad, bad, (bad + good) / 2, (bad + 2 * good) / 3, bad, good, toxicity.CLEARLY_CLEAN, toxicity.CLEARLY_CLEAN]
    found = model.worst(pa.array(texts, pa.large_string()))
    assert np.allclose(found[:, 0], expected, atol=1e-5)
    assert np.allclose(found[:, 1], np.log1p([1, 3, 10, 20, 20, 1, 0, 0]))
