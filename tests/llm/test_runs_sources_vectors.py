"""Repeated words, source comparison and vector search against brute force, odd rows included."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchcraft.llm import divergence, periodic, quality, topk
from batchcraft.llm.slices import by_text_size


def runs_of(words):
    """Every run as (start, length, smallest period), found by comparing the words at each distance."""
    codes = np.unique(np.array([*words, ""]), return_inverse=True)[1][:-1]
    found = {}
    for q in range(1, len(words) // 3 + 1):
        breaks = np.flatnonzero(np.concatenate([[True], codes[:-q] != codes[q:], [True]]))
        for start, end in zip(breaks[:-1].tolist(), breaks[1:].tolist(), strict=True):
            if end - start - 1 + q >= max(24, 3 * q):
                found.setdefault((start, end - start - 1 + q), q)
    return sorted((a, n, q) for (a, n), q in found.items())


def test_runs_in_texts(spark):
    random = np.random.default_rng(1)
    # Made-up texts of repeated stretches over small and large vocabularies.
    made = [" ".join(f"w{x}" for _ in range(random.integers(1, 6)) for x in np.tile(
        random.integers(0, kinds, random.integers(1, 60)), random.integers(1, 9)).tolist()) for kinds in range(1, 60)]
    texts = [*made, None, "", " \t ", "a " * 23, "a\n" * 24, "é é " * 30, "a " * 5000 + "b " + "a " * 5000,
             " ".join(map(str, range(2100))) + " " + " ".join(map(str, [*range(2100), *range(2100)]))]
    rows = [(k, t, "old") for k, t in enumerate(texts)] * 2
    result = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(result) == len(rows)
    for row in result:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_of(words) if len(words) < 9000 else [(0, 5000, 1), (5001, 5000, 1)]
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2])), row.doc_id
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_run_with_most_periods_comes_first(spark):
    texts = [(1, "a b c d e f g h " * 3 + "x " + "p q " * 12 + "y " + "r s " * 12), (2, "no run")]
    got = {r.doc_id: r for r in periodic.run_summary(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 25, 24, 2, 12000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)


def test_looking_for_runs_in_parts_changes_nothing(monkeypatch):
    words = np.concatenate([np.tile(np.arange(q), 5) for q in range(1, 90)]).astype(np.int32)
    offsets = np.array([0, 0, 7000, len(words)])
    whole = periodic.find_runs(words, offsets)
    monkeypatch.setattr(periodic, "_BLOCKS_WAITING", 10)
    monkeypatch.setattr(periodic, "_AT_ONCE", 64)
    monkeypatch.setattr(periodic, "_LONGEST_BLOCK", 16)
    assert len(whole) > 50 and (periodic.find_runs(words, offsets) == whole).all()


def test_sources_of_a_language(spark):
    random = np.random.default_rng(2)
    vocabulary = ["The", "the,", "cat-dog", "dog", "naïve", "x1y", "É", "ha-ha", "42", " ", "zoo."]
    rows = [(" ".join(random.choice(vocabulary, random.integers(0, 9))), lang, source)
            for lang in ("en", "e", None) for source in ("n", "s2", None, "") for _ in range(6)]
    # Made up: a pair of names that joins to the same text as another one, sources and languages without terms.
    rows += [("the cat", "e", "ns"), ("the", "en", "s"), (None, "fr", "s1"), ("", "fr", "s2"), ("1 2", "fr", "s3")]
    per_document, per_source, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        per_document[lang].update(set(terms))
        per_source[lang, source].update(terms)
        sources[lang].add(source)
    want = set()
    for lang, names in sources.items():
        kept = [t for t, n in per_document[lang].items() if n >= 3]
        counts = {s: [per_source[lang, s][t] for t in kept] for s in names}
        counts[None] = [sum(c) for c in zip(*counts.values(), strict=True)]
        share = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in counts.items()}
        for s in names:
            pairs = [(o, sum((p - q)**2 // q for p, q in zip(share[s], share[o], strict=True))) for o in names - {s}]
            terms = [(t, (p - q)**2 // q) for t, n, p, q in zip(kept, counts[s], share[s], share[None], strict=True) if n and p > q]
            for part, values in (("pair", pairs), ("term", terms)):
                values.sort(key=lambda v: (-v[1], v[0].encode()))
                want |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(values, 1) if part == "pair" or k <= 4}
    documents = spark.createDataFrame([(*r, "old") for r in rows], "text string, lang string, source string, item string").repartition(3)
    result = [tuple(r) for r in divergence.compare_sources(documents, top_terms=4).collect()]
    assert set(result) == want and len(result) == len(want)
    assert divergence.compare_sources(documents.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 10**8])
def test_best_matches(spark, scale):
    random = np.random.default_rng(3)
    # Small whole numbers, so that many scores tie; a third of the vectors are alike.
    vectors = [(int(i), (random.integers(-2, 3, 4) * scale).tolist() if i % 3 else [scale] * 4) for i in random.permutation(300)]
    vectors += [(5, vectors[0][1]), (900, None), (None, [scale] * 4), (901, [1, 2]), (905, [3]), (910, [])]
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, vector array<long>, score int")
    want = Counter()
    for n, (query, q) in enumerate(vectors):
        if query is not None and q is not None and query % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v, strict=True)), i) for m, (i, v) in enumerate(vectors)
                      if m != n and i is not None and v is not None and len(v) == len(q)]
            want.update((query, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:3], 1))
    assert Counter(tuple(r) for r in topk.best_matches(table, F.col("vec_id") % 5 == 0, 3).collect()) == want
    assert topk.best_matches(table.limit(0), F.lit(True)).count() == 0
    assert topk.best_matches(table, F.lit(False)).count() == 0


def test_vectors_that_take_no_part(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(topk.whole_vectors(F.col("v"))).collect()]
    assert got == [[128, -1], None, None, None, None, []]


def test_line_features_do_not_depend_on_batches(spark, monkeypatch):
    texts = [(k, "line\n" * k + "word word " * (k % 7)) for k in range(200)] + [(200, None)]
    model = quality.LineModel(np.linspace(-1, 1, 36), 0.1, 0.5, np.zeros(36), np.ones(36))
    score = lambda: {r.doc_id: r.score for r in quality.score_quality(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    whole = score()
    monkeypatch.setattr(quality, "TEXT_BYTES", 100)
    assert score() == pytest.approx(whole)


def test_parts_by_text_size():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "é", "x" * 50, "", "ab"]})
    assert [p.column("text").to_pylist() for p in by_text_size(iter([batch]), 5)] == [["abc", None, "é"], ["x" * 50], ["", "ab"]]
