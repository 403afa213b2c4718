"""Near-duplicate documents by SimHash distance.

A text's fingerprint has one bit per position of its shingles' 64-bit hashes:
the value that most shingles have there.  Texts whose fingerprints differ in
few bits are near-duplicates, and so are texts that a chain of such links
joins.

Fingerprints are compared through BK-trees, whose children hang on their parent
by their distance to it, so a search follows only the edges within the radius.
One tree over the whole corpus would have to be sent to every task.  Instead,
fingerprints are cut into eight bytes.  Two that differ in at most two bits
agree in at least six of them, so each choice of six bytes deals the
fingerprints into small groups, and every group gets a tree of its own where it
lies.  A group cannot exceed 65,536 distinct fingerprints, however many
documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.components import connected_components, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCKS = 8
_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    Capitals A-Z count as small letters, words end at ASCII white space, and
    repeated shingles count each time.  A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], _SEED) for a, b in
                       zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(rows[k:k + 65536], axis=1).sum(0, dtype=np.int64) for k in range(0, n, 65536))
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash`` of every whole text; NULL counts as empty."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "simhash": pa.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())})

    return documents.select("doc_id", "text").mapInArrow(prints, "doc_id long, simhash long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """BK-trees of many groups of distinct fingerprints, built side by side."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        """``groups`` ascends; the first value of each group is its tree's root."""
        self.values = values
        first = np.concatenate([[True], groups[1:] != groups[:-1]])
        self.root = np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))
        waiting, parent, edges = np.flatnonzero(~first), self.root[~first], []
        while len(waiting):
            slot = parent * 65 + _distance(values[waiting], values[parent])
            order = np.argsort(slot, kind="stable")
            waiting, slot = waiting[order], slot[order]
            # The first to reach a free place below a node takes it; the others move on below it.
            new = np.concatenate([[True], slot[1:] != slot[:-1]])
            edges.append((slot[new], waiting[new]))
            child = waiting[np.maximum.accumulate(np.where(new, np.arange(len(waiting)), 0))]
            waiting, parent = waiting[~new], child[~new]
        slots, nodes = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in
                        (list(zip(*edges, strict=True)) or ((), ())))
        order = np.argsort(slots, kind="stable")
        self.slots, self.nodes = slots[order], nodes[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, other member of its group) at most ``radius`` bits apart."""
        at, found = self.root[queries], []
        while len(queries):
            d = _distance(self.values[queries], self.values[at])
            near = (d <= radius) & (at != queries)
            found.append((queries[near], at[near]))
            low = np.searchsorted(self.slots, at * 65 + np.maximum(d - radius, 0), "left")
            high = np.searchsorted(self.slots, at * 65 + np.minimum(d + radius, 64), "right")
            n = high - low
            at = self.nodes[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            queries = np.repeat(queries, n)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _group_links(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group's near members as directly as their chains do."""
    forest = Forest(values, groups)
    step = max(1, 4_000_000 // int(np.bincount(np.unique(groups, return_inverse=True)[1]).max()))
    pairs = [forest.within(np.arange(k, min(k + step, len(values))), radius) for k in range(0, len(values), step)]
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    low = np.arange(len(values))
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        low = low[low]
        if (low == before).all():
            break
    linked = np.flatnonzero(low != np.arange(len(low)))
    return values[linked], values[low[linked]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has a column ``simhash`` without repeats.  Chains are kept: two
    fingerprints are joined by a chain of the links returned exactly if they
    are joined by a chain of near pairs.
    """
    if not 0 <= max_bits < _BLOCKS:
        raise ValueError(f"max_bits must be between 0 and {_BLOCKS - 1}")
    masks = [int.from_bytes(bytes(255 * (i in kept) for i in range(_BLOCKS)), "big", signed=True)
             for kept in combinations(range(_BLOCKS), _BLOCKS - max_bits)]
    groups = (prints.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in masks])))
              .groupBy("pos", "col").agg(F.collect_list("simhash").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            if len(members):
                values = members.flatten().to_numpy()
                sizes = members.value_lengths().to_numpy()
                a, b = _group_links(values, np.repeat(np.arange(len(sizes)), sizes), max_bits)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return groups.mapInArrow(link, "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, simhash, component_id`` per document; component_id is the smallest id of its group.

    Repeated rows of one id are one document if their texts agree.  Documents
    without words have fingerprint 0 and are linked like any other.  An empty
    table gives an empty result.
    """
    prints = saved(fingerprints(documents, shingle_words), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(spark, near_links(distinct, max_bits))
    grouped = distinct.join(roots, distinct.simhash == roots.node, "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.join(lowest, "root").select("simhash", "component_id"), "simhash")
            .select("doc_id", "simhash", "component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(spark, documents).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
