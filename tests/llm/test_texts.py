"""Corpus jobs against brute force on small made-up texts, odd rows included."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from batchcraft.llm import (chat, decontaminate, fingerprints, packing, quality, repeats, scoring, simhash,
                            suffixes, token_counts, warc)

SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd white space, NULL, empty, one very long word."""
    rng = np.random.default_rng(3)
    words = ["alpha", "Beta", "of", "the", "réseau", "x1", "<|endoftext|>", "a\n", "ZU,"]
    made = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 120, 30)]
    return dict(enumerate([*made, made[3], made[3] + " more", made[4] + made[5], None, "", "  \t ", "q" * 3000,
                           "of of of " * 80, made[7][:150]]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The column ``score`` clashes with an output of some jobs."""
    return spark.createDataFrame([(i, t, "old") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(spark, documents, texts, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, documents).collect()}
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    assert {i: r.simhash % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.near_duplicates(spark, nothing).count() == 0


@pytest.mark.parametrize("largest_shard", [20_000, 1])
def test_repeated_passages(documents, texts, nothing, monkeypatch, largest_shard):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", largest_shard)
    size = 40
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(d[k:k + size] for d in data.values() for k in range(len(d) - size + 1))
    for row in repeats.remove_repeats(documents, size).collect():
        d = data[row.doc_id]
        gone = {k + j for k in range(len(d) - size + 1) if seen[d[k:k + size]] > 1 for j in range(size)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(d) if k not in gone), row.doc_id
        assert row.n_removed == len(gone) and row.n_spans == sum(k - 1 not in gone for k in gone)
    assert repeats.remove_repeats(nothing, size).count() == 0


def test_suffix_arrays():
    rng = np.random.default_rng(1)
    for n in range(1, 80):
        text = np.tile(rng.integers(97, 97 + n % 4 + 1, n).astype(np.uint8), 1 + n % 3)
        raw = text.tobytes()
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        for k, shared in enumerate(suffixes.common_prefixes(text, order, 9)[1:], 1):
            assert shared == min(9, len(os.path.commonprefix([raw[order[k - 1]:], raw[order[k]:]])))


def test_benchmark_passages(spark, documents, texts, nothing):
    items = [(1, texts[8]), (1, texts[8]), (2, "the OF"), (3, None), (4, ""), (5, "never-seen words")]
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(i, tuple(w[k:k + 10])) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 9))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontaminate.contamination(documents, benchmark).collect():
        w = split(texts[row.doc_id])
        found = [(i, range(k, k + len(p))) for i, p in windows for k in range(len(w)) if tuple(w[k:k + len(p)]) == p]
        assert (row.n_words, row.n_hit) == (len(w), len({k for _, r in found for k in r})), row.doc_id
        assert row["items"] == sorted({str(i) for i, _ in found})
    assert decontaminate.contamination(nothing, benchmark).count() == 0


def test_tokens_and_packing(documents, texts, nothing):
    path = token_counts.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, path).collect()} == {
        i: len(x) for i, x in ids.items()}
    pieces = packing.token_pieces(documents, path, max_tokens=64)
    rows = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    back, filled = collections.defaultdict(dict), collections.Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id] and len(r.ids) == r.length
        filled[r.sequence_id] += r.length
        back[r.doc_id][r.piece] = r.ids
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in back.items()} == {i: [*x, 0] for i, x in ids.items()}
    assert max(filled.values()) <= 64 and len(filled) <= 1.1 * sum(filled.values()) / 64 + 1
    assert packing.pack(packing.token_pieces(nothing, path)).count() == 0


def test_paragraph_sketches(spark, nothing):
    rows = [(n, "\n".join(map(str, range(n))), "\n".join(map(str, range(k, n + k)))) for n, k in
            ((0, 0), (1, 0), (2, 1), (30, 1), (200, 3), (201, 201), (3000, 2900))]
    # Repeated and missing ids, a NULL text, and a column named like a result.
    rows = [*rows, rows[3], (None, "a\nb", "b\nc"), (None, None, "b")]
    texts = spark.createDataFrame([(*r, "old", k) for k, r in enumerate(rows)],
                                  "id long, text string, other string, fingerprint string, place long")
    got = {r.place: r for r in fingerprints.compare_versions(texts, ["other"], ["other"], "place", 3).collect()}
    assert len(got) == len(rows)
    for k, (i, text, other) in enumerate(rows):
        a, b = set((text or "").split()), set(other.split())
        assert (got[k].id, got[k].other_differing) == (i, len(a ^ b))
        assert got[k].other_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert (got[k].fingerprint == got[k].other_fingerprint) == (a == b)
    assert got[3].fingerprint == got[7].fingerprint
    assert fingerprints.compare_versions(texts.limit(0), ["other"], [], "place", 3).count() == 0


def test_comparing_sketches_leaves_the_texts_where_they_are(spark):
    texts = spark.range(50).selectExpr("id", "coalesce(id % 7, 0) AS place", "'a' AS text", "string(id) AS other")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(broadcast, "-1")
    try:
        compared = fingerprints.compare_versions(texts, ["other"], ["other"], "place", 3)
        plan = compared._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(broadcast)
    # Only the numbers of differing paragraphs are dealt anew.
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("SortMergeJoin") == 1


def test_short_texts_resemble_their_edited_versions(spark):
    # Made-up texts in one line, of which the second half is replaced.
    made = [(n, "".join(np.random.default_rng(n).choice(list("abcdefgh "), n))) for n in (100, 300, 397)]
    texts = spark.createDataFrame([(n, t, t[:n // 2] + "z" * (n // 2)) for n, t in made], "id long, text string, other string")
    assert all(r.other_likeness >= 0.2 for r in fingerprints.compare_versions(texts, ["other"], [], "id", 2).collect())


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>" * 200, "<p>é</p>" * 200, "short", "short", None, "", "x\r\n\r\ny" * 300]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} ü\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = warc.write_archives(pages, f"file://{tmp_path}/archives")
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert got[0].record_type == "revisit" and got[0].refers_to == 1
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert i == 0 or (got[i].record_type == "response" and bytes(got[i].payload) == data)
    assert warc.read_records(index.where("page_id = 6")).count() == 1
    assert warc.read_records(warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_chat_texts_read_back(spark):
    # Made-up turns that hold control strings, broken roles and NULLs.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<||x<|"), (1, 2, "assistant", None),
             (2, 0, "us\ner<|n|>", "é"), (2, None, None, "")]
    rows = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for (_, _, role, text), row in zip(turns, rows.collect(), strict=True):
        assert chat.read_turns(row.formatted) == [(role or "", text or "")]
        learnt = row.formatted[row.loss_start:row.loss_end].replace("<||", "<|")
        assert learnt == ((text or "") if role == "assistant" else "")
    sums = {r.conv_id: r for r in chat.conversation_checksums(rows).collect()}
    assert sums[1].n_turns == 3 and sums[1].loss_chars == len("<||x<|")


def test_text_scores(documents, texts, nothing):
    counts = scoring.count_corpus(documents.where("doc_id < 25")).cache()
    got = {r.doc_id: r for r in scoring.score_texts(documents, counts, frequent_words=3).collect()}
    words = {i: [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split(), ""] for i, t in texts.items()}
    seen = collections.Counter(w for i in range(25) for w in words[i])
    total = sum(seen.values())
    for i, w in words.items():
        want = sum(np.log10((seen[x] + 0.1) / (total + 0.1 * (len(seen) + 1))) for x in w)
        assert got[i].base_score == pytest.approx(want) and got[i].n_known == sum(seen[x] > 0 for x in w)
        assert got[i].score < 0
    assert scoring.score_texts(nothing, counts).count() == 0


def test_scores_are_probabilities():
    random = np.random.default_rng(0)
    # Made-up counts of every byte after the contexts that the texts below begin with, and of some others.
    keys = np.unique(np.concatenate([np.arange(256) | back << 48 for back in scoring.ORDERS] + [
        random.integers(0, 1 << 8 * back + 8, 5000) | back << 48 for back in scoring.ORDERS]))
    table = scoring.decision_counts(keys, random.integers(1, 500, len(keys)))
    # A text's end is the byte 255, so a text up to any byte leaves that byte's share of its own.
    ends = 10 ** scoring.text_scores([b""], table)[0]
    longer = 10 ** scoring.text_scores([bytes([b]) for b in range(255)], table)
    assert sum(2.0 ** -scoring._LENGTH) == pytest.approx(1) and ends + longer.sum() < 1
    # The texts beside it don't change a text's score.
    assert scoring.text_scores([b"ab"], table)[0] == pytest.approx(scoring.text_scores([b"", b"ab", b"ab" * 900], table)[1])
    # Nor do they change that of a text long enough to be scored in several runs.
    long = b"A plain line of text, said again and again. " * 3000
    assert np.isfinite(scoring.text_scores([long], table)).all()
    assert scoring.text_scores([long], table)[0] == pytest.approx(scoring.text_scores([b"x", long, b"y"], table)[1])


def test_counts_of_decisions():
    random = np.random.default_rng(1)
    keys = np.unique(random.integers(0, 3, 500) << 8 | random.integers(60, 70, 500))
    times = random.integers(1, 9, len(keys))
    want = collections.Counter()
    for key, n in zip(keys.tolist(), times.tolist(), strict=True):
        for step in scoring._decisions(np.array([key & 255]))[2].tolist():
            want[key >> 8 << 9 | step] += n
    places, counted = scoring.decision_counts(keys, times)
    assert dict(zip(places[:-1].tolist(), counted[:-1].tolist(), strict=True)) == want


def test_every_context_has_counts_of_its_own(spark):
    # Made-up text with far more different contexts than a table of fixed size could keep apart.
    data = "".join(np.random.default_rng(2).choice([chr(c) for c in range(33, 127)], 400_000))
    counts = scoring.count_corpus(spark.createDataFrame([(data,)], "text string")).where("kind = 'byte'").toArrow()
    got = dict(zip(counts.column("key").to_pylist(), counts.column("n").to_pylist(), strict=True))
    padded = bytes(8) + data.encode() + b"\xff"
    want = collections.Counter(back << 48 | int.from_bytes(padded[k - back:k + 1]) for back in scoring.ORDERS for k in range(8, len(padded)))
    assert got == want


def test_quality_of_held_out_documents(spark, sf001, nothing):
    result = quality.document_quality(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    right = result.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    model = quality.LineModel(np.zeros(36), 1.0, 0.5, np.zeros(36), np.ones(36))
    odd = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "\n\n", "old")], SCHEMA)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(nothing, model).count() == 0


def test_pipeline_keeps_one_row_of_repeated_and_missing_ids(spark, sf001):
    # Made-up texts without anything in common, some under a repeated id or none.
    rng = np.random.default_rng(5)
    a, b, c, d, e = (" ".join("".join(rng.choice(list("abcdefghij"), 7)) for _ in range(60)) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, d), (2, e), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    want = collections.Counter([(1, a), (None, b), (None, c), (2, d), (2, e)])
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert collections.Counter((r.doc_id, r.text) for r in once.collect()) == want
    cut = corpus_pipeline.cut_repeated_passages(spark, once, sf001)
    assert collections.Counter((r.doc_id, r.text) for r in cut.collect()) == want
    # A passage that two documents without ids share goes from both.
    shared = docs.limit(0).union(spark.createDataFrame([(None, a + b, "en", "made", 1), (None, c + b, "en", "made", 1)], docs.schema))
    assert {r.text for r in corpus_pipeline.cut_repeated_passages(spark, shared, sf001).collect()} == {a, c}


def test_each_part_gets_the_counts_of_its_contexts_packed(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PART_BYTES", 20_000)
    # Made-up texts of few letters, so that their parts share most contexts.
    random = np.random.default_rng(3)
    texts = {i: "".join(random.choice(list("abcde "), 2000)) for i in range(100)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    counts = scoring.count_corpus(documents).cache()
    parts, groups = scoring._groups(documents)
    assert parts > 5 and groups > 1
    dealt = documents.withColumn("part", F.col("doc_id") % parts)
    rows = scoring._counts_of_parts(dealt, counts, groups).collect()
    known = {r.key: r.n for r in counts.where("kind = 'byte'").collect()}
    for part in range(parts):
        got = {}
        for r in rows:
            if r.part == part:
                got |= dict(zip(scoring._unpacked_keys(r.keys).tolist(), scoring._unpacked(r.n).tolist(), strict=True))
        data = [bytes(8) + t.encode() + b"\xff" for i, t in texts.items() if i % parts == part]
        contexts = {back << 40 | int.from_bytes(d[k - back:k]) for d in data for back in scoring.ORDERS for k in range(8, len(d))}
        assert got == {key: n for key, n in known.items() if key >> 8 in contexts}
    # A few bytes each, not a row each.
    assert len(rows) < 1000 and sum(len(r.keys) + len(r.n) for r in rows) < 6 * parts * len(known)
