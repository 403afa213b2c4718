"""Passages that occur more than once in a corpus, found exactly.

No suffix array spans a whole corpus, so its windows are first dealt out by
content.  A window (200 bytes) goes by the least hash among the short strings
inside it, its anchor; equal windows have equal anchors.  Neighbouring windows
mostly share their anchor and travel as one stretch of text.  Stretches whose
anchor occurs once cannot repeat, and equal stretches are looked at once.  The
rest gets suffix arrays, shard by shard: suffixes that start alike for a whole
window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.components import saved
from batchcraft.llm.quality import text_bytes
from batchcraft.llm.suffixes import repeated_windows

WINDOW_BYTES = 200
SHARD_BYTES = 2_000_000
SHARD_STRETCHES = 20_000
_BLOCK = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def window_anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of the window of ``size`` bytes at each start.

    ``data`` holds at most ``2 ** 21`` bytes.  Of equal hashes the leftmost counts,
    so equal windows have their anchor in the same place too.
    """
    h = (np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))[data]
    step = 1
    while step * 6 <= size:
        h = h[:-step] * np.uint64(pow(_FACTOR, step, 1 << 64)) + h[step:]
        step *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_FACTOR)
    h ^= h >> np.uint64(29)
    place = np.uint64((1 << 21) - 1)
    least = (h & ~place) | np.arange(len(h), dtype=np.uint64)
    width, step = size - step + 1, 1
    # The least of ``width`` neighbours, from ever longer minima.
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    least = (least & place).astype(np.int64)
    return h[least], least


def stretches(documents: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """Stretches of windows with one anchor in one place: ``doc_id, anchor, content, start, n``.

    ``n`` windows start from byte ``start`` on; ``content`` hashes the text that
    they cover.  Texts shorter than ``size`` have none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for low in range(0, len(data) - size + 1, _BLOCK):
                block = data[low:low + _BLOCK + size - 1]
                anchors, places = window_anchors(block, size)
                at = np.arange(low, low + len(anchors))
                doc = np.repeat(np.arange(len(doc_ids)), np.diff(np.searchsorted(at, offsets)))
                inside = at + size <= offsets[doc + 1]
                at, doc, anchors, places = at[inside], doc[inside], anchors[inside], places[inside]
                if not len(at):
                    continue
                new = np.flatnonzero((places[1:] != places[:-1]) | (doc[1:] != doc[:-1])) + 1
                first = np.concatenate([[0], new])
                n = np.diff(np.append(first, len(at)))
                begin = at[first]
                text = memoryview(data)
                digest = xxhash.xxh64_intdigest
                content = np.array([digest(text[a:b]) for a, b in
                                    zip(begin.tolist(), (begin + n + size - 1).tolist(), strict=True)], np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids[doc[first]], "anchor": anchors[first].view(np.int64),
                    "content": content.view(np.int64), "start": begin - offsets[doc[first]], "n": n.astype(np.int32)})

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, anchor long, content long, start long, n int")


def _by_suffix_array(texts: DataFrame, size: int) -> DataFrame:
    """Repeated windows among stretches of equal anchor: ``anchor, content, first, last`` (within the stretch)."""
    def shard(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(t for _, _, t in rows), np.uint8)
        lengths = np.array([len(t) for _, _, t in rows])
        begin = np.cumsum(lengths) - lengths
        valid = np.ones(len(text), bool)
        for back in range(1, size):
            valid[begin + lengths - back] = False
        found = np.concatenate([[False], repeated_windows(text, valid, size), [False]])
        edges = np.flatnonzero(found[1:] != found[:-1])
        first, last = edges[::2], edges[1::2] - 1
        # A run of repeats never crosses stretches: the last windows' starts of each are not valid.
        row = np.searchsorted(begin, first, side="right") - 1
        return pa.RecordBatch.from_pydict({
            "anchor": np.array([a for a, _, _ in rows], np.int64)[row],
            "content": np.array([c for _, c, _ in rows], np.int64)[row],
            "first": first - begin[row], "last": last - begin[row]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[2])
        if rows:
            yield shard(rows)

    return (texts.select("anchor", "content", "text").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor long, content long, first long, last long"))


def _by_single_window(texts: DataFrame, size: int) -> DataFrame:
    """The same for anchors with too many stretches for one shard: every window is hashed and counted alone."""
    windows = (texts.select("anchor", "content", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - size)).alias("at"))
               .select("anchor", "content", "at", F.substring("text", F.col("at") + 1, F.lit(size)).alias("window"))
               .select("anchor", "content", "at", F.xxhash64("window").alias("h"), F.crc32("window").alias("g")))
    twice = windows.groupBy("anchor", "h", "g").count().where("count > 1").drop("count")
    at = F.col("at").cast("long")
    return windows.join(twice, ["anchor", "h", "g"]).select("anchor", "content", at.alias("first"), at.alias("last"))


def repeated_spans(documents: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, spans`` of the documents with repeats: spans (start, stop) in bytes, which may overlap.

    They cover every byte of every string of ``size`` bytes that starts
    anywhere else too, in the same document or another one.
    """
    parts = saved(stretches(documents, size), "stretches")
    contents = parts.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n")).alias("at"))
    common = contents.groupBy("anchor").agg(F.count("*").alias("n_contents"), F.sum("copies").alias("n_copies"))
    shared = saved(contents.join(common.where("n_copies > 1"), "anchor")
                   .select("anchor", "content", "copies", "n_contents", "at.*"), "shared")
    # The text of one copy of each stretch that has company.
    wanted = shared.where("n_contents > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "content", "n_contents", "start", "n")).alias("parts"))
    texts = (documents.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(wanted, "doc_id")
             .select("bytes", F.explode("parts").alias("p"))
             .select("p.anchor", "p.content", "p.n_contents",
                     F.substring("bytes", (F.col("p.start") + 1).cast("int"), F.col("p.n") + size - 1).alias("text")))
    texts = saved(texts, "stretch-texts")
    hot = F.col("n_contents") > SHARD_STRETCHES
    whole = shared.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("first"),
                                              (F.col("n") - 1).cast("long").alias("last"))
    found = (_by_suffix_array(texts.where(~hot), size).union(_by_single_window(texts.where(hot), size)).union(whole)
             .groupBy("anchor", "content").agg(F.collect_set(F.struct("first", "last")).alias("found")))
    return (parts.join(found, ["anchor", "content"]).select("doc_id", "start", F.explode("found").alias("f"))
            .select("doc_id", F.struct((F.col("start") + F.col("f.first")).alias("start"),
                                       (F.col("start") + F.col("f.last") + size).alias("stop")).alias("span"))
            .groupBy("doc_id").agg(F.collect_set("span").alias("spans")))


def remove_repeats(documents: DataFrame, size: int = WINDOW_BYTES, as_text: bool = False) -> DataFrame:
    """``documents`` with ``kept`` (the bytes that no repeat covers), ``n_removed`` and ``n_spans``.

    ``kept`` is binary, or with ``as_text`` a string without the letters that a
    cut went through.  Every copy goes, the first one too.  NULL counts as empty and stays empty.
    Repeated rows of one id are documents with equal texts.  Older columns of
    these names are replaced.
    """
    old = documents.drop("kept", "n_removed", "n_spans", "spans")
    joined = old.join(repeated_spans(old, size), "doc_id", "left").select(*old.columns, "spans")
    schema = old.withColumns({"kept": F.lit("" if as_text else b""), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                kept, end, runs = [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > end or not runs:
                        runs += 1
                        kept.append(data[end:span["start"]])
                    end = max(end, span["stop"])
                kept = b"".join([*kept, data[end:]])
                rows.append((kept.decode(errors="ignore") if as_text else kept, len(data) - len(kept), runs))
            if rows:
                kept, removed, runs = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                    names=[*batch.schema.names[:-1], "kept", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all passages of 200 bytes that occur twice are cut out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
