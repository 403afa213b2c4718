"""Probability of texts under a model of the corpus, by logistic context mixing.

A text is a sequence of binary decisions: the code bits of its bytes, shorter
for common letters.  For each decision, several predictors look up how often it
went either way after the same last bytes in all training texts.  These counts
are a table with a row for each context and next byte, which grows with the
corpus.  Texts are dealt into parts, and each part gets the counts of the
contexts that occur in it, many packed into one value.  The predictors' log odds are added up with weights that a gate
chooses by how much the longer contexts have seen.  Going through a text, the
weights follow the errors made so far in it, so the mix adapts to each text.

Next to it stands a plain model of single words, as a yardstick.
"""

from __future__ import annotations

import heapq
import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.components import saved

ORDERS = (2, 3, 4, 5)
PART_BYTES = 8_000_000
FREQUENT_WORDS = 100_000
_END = 255  # never part of UTF-8
_PAD = 8
_COUNTED = 1 << 20  # bytes looked at together when counting
_HELD = 1 << 22  # counts that a task keeps before it passes them on
_PARTS_PER_GROUP = 4  # parts of the texts for each group of contexts
_PRIME = 1_000_003  # spreads contexts over their groups
_CONTEXTS = 512  # contexts whose decisions are counted together
_SCORED = 1 << 15  # and when scoring
_LOOKED_UP = 64  # such runs share one search for their contexts
_BLOCK_BITS = 512
_RATE = 2.0
# Starting weights of the predictors, shortest context first, by gate: how often
# the two longest contexts were seen (never, rarely, often).
_WEIGHTS = np.array([
    [0.7, 0.4, 0.0, 0.0], [0.5, 0.3, 0.05, 0.0], [0.27, 0.3, 0.35, 0.0],
    [0.5, 0.2, 0.3, 0.0], [0.3, 0.25, 0.3, 0.05], [0.1, 0.37, 0.33, 0.2],
    [0.4, 0.4, 0.3, 0.0], [0.35, 0.3, 0.25, 0.0], [0.06, 0.22, 0.47, 0.35]], np.float32)


def _byte_code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A prefix code for bytes: code lengths, where each code starts, and all codes in a row.

    A step of a code is twice the node decided at, plus the bit.  Built from
    rough letter frequencies.  Any code gives valid probabilities; a fitting one
    asks fewer questions.
    """
    weight = {b: 0.02 for b in range(256)}
    weight |= {b: 0.1 for b in range(33, 91)} | {b: 0.15 for b in range(128, 192)}
    weight |= {ord(c): 12 / (1 + i / 3) ** 1.3 for i, c in enumerate("etaoinshrdlucmfwygpbvkxqjz")}
    weight |= {ord(" "): 18, ord("\n"): 0.5, ord("."): 1, ord(","): 0.8, 0xC3: 3}
    tie = itertools.count()
    heap = [(w, next(tie), b) for b, w in weight.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (w1, _, a), (w2, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(heap, (w1 + w2, next(tie), (a, b)))
    # Nodes are numbered from the top down, so that a byte's first decisions lie side by side.
    paths, number, level = {}, itertools.count(), [(heap[0][2], ())]
    while level:
        below = []
        for node, path in level:
            if isinstance(node, int):
                paths[node] = path
            else:
                n = next(number)
                below += [(node[k], (*path, 2 * n + k)) for k in (0, 1)]
        level = below
    length = np.array([len(paths[b]) for b in range(256)])
    return length, np.cumsum(length) - length, np.concatenate([paths[b] for b in range(256)])


_LENGTH, _START, _STEPS = _byte_code()


def _contexts(history: np.ndarray, counts: np.ndarray, orders: tuple[int, ...] = ORDERS) -> list[np.ndarray]:
    """For each predictor, a key for every byte that counts in ``history[_PAD:]``: how many bytes before it
    are looked at, these bytes, and in the lowest 8 bits the byte itself."""
    kept = np.flatnonzero(counts)
    key, keys = history[_PAD:].astype(np.int64), []
    for back in range(1, max(orders) + 1):
        key |= history[_PAD - back:len(history) - back].astype(np.int64) << 8 * back
        if back in orders:
            keys.append(key[kept] | back << 48)
    return keys


def _decisions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many decisions each byte takes; per decision, the position of its byte, and its step."""
    n = _LENGTH[data]
    byte = np.repeat(np.arange(len(data)), n)
    return n, byte, _STEPS[np.arange(len(byte)) + (_START[data] - np.cumsum(n) + n)[byte]]


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many decisions each key's byte takes; per decision, the position of its key, and its context and step."""
    n, byte, steps = _decisions(keys & 255)
    return n, byte, (keys >> 8 << 9)[byte] | steps


def decision_counts(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts with steps, ascending, and how often each was taken, from distinct ascending ``keys`` seen ``n`` times."""
    context = keys >> 8
    first = np.flatnonzero(np.diff(context, prepend=-1))
    places, times = [], []
    for low in range(0, len(first), _CONTEXTS):
        begin, end = first[low], first[low + _CONTEXTS] if low + _CONTEXTS < len(first) else len(keys)
        _, byte, steps = _decisions(keys[begin:end] & 255)
        own = first[low:low + _CONTEXTS]
        nth = np.repeat(np.arange(len(own)) << 9, np.diff(own, append=end))
        # Sums of doubles are exact here: no corpus has 2 ** 53 bytes.
        taken = np.bincount(nth[byte] | steps, n[begin:end][byte])
        found = np.flatnonzero(taken)
        places.append(context[own][found >> 9] << 9 | found & 511)
        times.append(taken[found].astype(np.int64))
    # An end that no search passes.
    return np.concatenate([*places, [np.iinfo(np.int64).max]]), np.concatenate([*times, [0]])


def _odds(keys: np.ndarray, counted: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the decisions of each key start; per decision, log odds of the step taken, and how often its
    context was seen (0 never to 2 often).  Keys that repeat are looked up once."""
    found = pa.array(keys).dictionary_encode()
    keys = found.dictionary.to_numpy()
    order = np.argsort(keys)
    n, _, places = _places(keys[order])
    start = np.empty(len(keys), np.int32)
    start[order] = np.cumsum(n) - n

    # The two steps from a node lie side by side.
    at = np.searchsorted(counted[0], places & ~1)
    low = np.where(counted[0][at] == places & ~1, counted[1][at], 0)
    at += low > 0
    high = np.where(counted[0][at] == places | 1, counted[1][at], 0)
    taken, other = np.where(places & 1, high, low), np.where(places & 1, low, high)
    seen = taken + other
    return (start[found.indices.to_numpy()], np.log((taken + 0.05) / (other + 0.05)).astype(np.float32),
            (seen > 0).astype(np.int8) + (seen >= 8))


def _segments(texts: list[bytes], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts cut into runs of bounded size: bytes after ``_PAD`` bytes of context, which text each
    byte is of, and whether it counts (padding between texts does not)."""
    held, owner, size = [], [], 0
    for k, text in enumerate(texts):
        data = np.frombuffer(bytes(_PAD) + text + bytes([_END]), np.uint8)
        for low in range(_PAD, len(data), limit):
            part = data[low - _PAD:low + limit]
            held.append(part)
            owner.append((k, len(part)))
            size += len(part)
            if size >= limit:
                yield _joined(held, owner)
                held, owner, size = [], [], 0
    if held:
        yield _joined(held, owner)


def _joined(held: list[np.ndarray], owner: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    which, sizes = np.array(owner).T
    ends = np.cumsum(sizes)
    counts = np.ones(ends[-1], bool)
    for k in range(_PAD):
        counts[ends - sizes + k] = False
    return np.concatenate(held), np.repeat(which, sizes)[_PAD:], counts[_PAD:]


def _word_hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (value >> 63 << 64)


def _words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z) between ASCII white space, then the end, which is an empty word."""
    return [*text.lower().split(), b""]


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: those of equal weight lie side by side."""
    planes = numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, as the small steps between them."""
    return _packed(np.diff(keys, prepend=0))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


def _by_group(context: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that has any of the contexts, and where these are, in order.

    Contexts that differ in their last byte only are of one group.
    """
    group = (context >> 8) % _PRIME % groups
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    return ((g, order[bounds[g]:bounds[g + 1]]) for g in range(groups) if bounds[g] < bounds[g + 1])


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    keys, n = (np.concatenate(c) for c in zip(*counted, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _groups(documents: DataFrame) -> tuple[int, int]:
    """How many parts the texts are dealt into, and how many groups their contexts."""
    parts = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    return parts, parts // _PARTS_PER_GROUP + 1


def count_corpus(documents: DataFrame) -> DataFrame:
    """What the models learn from ``documents``: ``kind, key, n``.

    Kind ``word`` counts word hashes.  Kind ``byte`` counts each byte after each
    context (see ``_contexts``), exactly.  Tasks pass their counts on packed, by
    groups of words or contexts.
    """
    _, groups = _groups(documents)

    def packed(kind: str, group: np.ndarray | list, keys: list, n: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(keys), pa.string()), "group": pa.array(group, pa.int32()),
                                           "keys": pa.array(keys, pa.binary()), "n": pa.array(n, pa.binary())})

    def of_words(words: Counter) -> pa.RecordBatch:
        keys, n = np.array([_word_hash(w) for w in words], np.int64), np.array(list(words.values()), np.int64)
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        own = [(g, keys[at].tobytes(), _packed(n[at])) for g in range(groups) if len(at := np.flatnonzero(keys % groups == g))]
        return packed("word", *([row[k] for row in own] for k in range(3)))

    def of_bytes(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        own = [(g, _packed_keys(keys[at]), _packed(n[at])) for g, at in _by_group(keys >> 8, groups)]
        return packed("byte", *([row[k] for row in own] for k in range(3)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        held, size = [], 0
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            for text in texts:
                words.update(_words(text))
            if len(words) > 500_000:
                yield of_words(words)
                words.clear()
            for history, _, counts in _segments(texts, _COUNTED):
                for keys in _contexts(history, counts):
                    held.append(np.unique(keys, return_counts=True))
                    size += len(held[-1][0])
                if size > _HELD:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if size > _HELD // 2:
                        yield of_bytes(*held[0])
                        held, size = [], 0
        yield of_words(words)
        if held:
            yield of_bytes(*_summed(held))

    def add(group: pa.Table) -> pa.Table:
        kind = group.column("kind")[0].as_py()
        read = _unpacked_keys if kind == "byte" else lambda data: np.frombuffer(data, np.int64)
        keys, n = _summed([(read(k.as_py()), _unpacked(c.as_py())) for k, c in zip(group.column("keys"), group.column("n"), strict=True)])
        return pa.table({"kind": pa.array([kind] * len(keys), pa.string()), "key": keys, "n": n})

    return (documents.select("text").mapInArrow(count, "kind string, group int, keys binary, n binary")
            .groupBy("kind", "group").applyInArrow(add, "kind string, key long, n long"))


def _contexts_of_parts(dealt: DataFrame, groups: int) -> DataFrame:
    """``group, part, contexts``: the contexts in each part of the texts, packed by group; some repeat."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts).tolist():
                texts = [(batch.column("text")[k].as_py() or "").encode() for k in np.flatnonzero(parts == part).tolist()]
                found = [np.unique(keys >> 8) for history, _, counts in _segments(texts, _COUNTED) for keys in _contexts(history, counts)]
                context = np.unique(np.concatenate(found))
                own = [(g, _packed_keys(context[at])) for g, at in _by_group(context, groups)]
                yield pa.RecordBatch.from_pydict({"group": pa.array([g for g, _ in own], pa.int32()), "part": pa.array([part] * len(own), pa.int64()),
                                                  "contexts": pa.array([c for _, c in own], pa.binary())})

    return dealt.select("part", "text").mapInArrow(find, "group int, part long, contexts binary")


def _counts_of_parts(dealt: DataFrame, counts: DataFrame, groups: int) -> DataFrame:
    """``part, keys, n``: for each part of the texts, packed, the counts of the contexts in it; some repeat."""
    known = counts.where("kind = 'byte'").select((F.shiftright("key", 16) % _PRIME % groups).cast("int").alias("group"), "key", "n")

    def look_up(wanted: pa.Table, known: pa.Table) -> pa.Table:
        keys, n = known.column("key").to_numpy(), known.column("n").to_numpy()
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        context = keys >> 8
        found = []
        for part, contexts in zip(wanted.column("part").to_pylist(), wanted.column("contexts"), strict=True):
            contexts = _unpacked_keys(contexts.as_py())
            low, high = np.searchsorted(context, contexts), np.searchsorted(context, contexts, side="right")
            size = high - low
            at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
            found.append((part, _packed_keys(keys[at]), _packed(n[at])))
        return pa.table({"part": pa.array([f[0] for f in found], pa.int64()), "keys": pa.array([f[1] for f in found], pa.binary()),
                         "n": pa.array([f[2] for f in found], pa.binary())})

    return (_contexts_of_parts(dealt, groups).groupBy("group").cogroup(known.groupBy("group"))
            .applyInArrow(look_up, "part long, keys binary, n binary"))


def _runs(texts: list[bytes], counted: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    """Runs of the texts: which text each byte is of, how many decisions it takes, and per predictor the
    decisions' log odds, and for the last two how often their contexts were seen."""
    for runs in itertools.batched(_segments(texts, _SCORED), _LOOKED_UP):
        # One predictor after the other, as the keys of all take much memory.
        looked_up = [_odds(np.concatenate([_contexts(history, counts, (back,))[0] for history, _, counts in runs]), counted)
                     for back in ORDERS]
        low = 0
        for history, owner, counts in runs:
            n = _LENGTH[history[_PAD:][counts]]
            before = np.cumsum(n) - n
            within = np.arange(n.sum())
            at = [np.repeat(start[low:low + len(n)] - before, n) + within for start, _, _ in looked_up]
            yield (owner[counts], n, [odds.take(a) for a, (_, odds, _) in zip(at, looked_up, strict=True)],
                   [seen.take(a) for a, (_, _, seen) in zip(at[-2:], looked_up[-2:], strict=True)])
            low += len(n)


def text_scores(texts: list[bytes], counted: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of each text, its end included, given the ``decision_counts`` of its contexts."""
    total = np.zeros(len(texts))
    # Of the text that the last segment ended in: blocks so far, and the sums of their errors.
    last, done, drift = -1, 0, np.zeros(len(ORDERS))
    for text, n, odds, seen in _runs(texts, counted):
        gate = (seen[-1] * 3 + seen[-2]).astype(np.intp)
        mixed = sum(weight[gate] * o for weight, o in zip(_WEIGHTS.T.copy(), odds, strict=True))
        miss = 1 / (1 + np.exp(mixed))
        # The weights in force for a block of decisions follow the errors of the text's earlier blocks.
        start = np.flatnonzero(np.diff(text, prepend=-1))
        text, sizes = text[start], np.add.reduceat(n, start)
        blocks = -(-sizes // _BLOCK_BITS)
        first = np.cumsum(blocks) - blocks
        inner = np.arange(blocks.sum()) - np.repeat(first, blocks)
        begin = np.repeat(np.cumsum(sizes) - sizes, blocks) + inner * _BLOCK_BITS
        lengths = np.diff(begin, append=len(mixed))
        carried = text[0] == last
        if carried:
            inner[:blocks[0]] += done
        rate = _RATE / ((inner + 1) * _BLOCK_BITS + 2000)
        ends = np.zeros(len(ORDERS))
        for k, o in enumerate(odds):
            slope = np.add.reduceat(miss * o, begin)
            past = np.cumsum(slope, dtype=np.float64) - slope
            past -= np.repeat(past[first], blocks)
            if carried:
                past[:blocks[0]] += drift[k]
            ends[k] = past[-1] + slope[-1]
            mixed += np.repeat((past * rate).astype(np.float32), lengths) * o
        last, done, drift = text[-1], inner[-1] + 1, ends
        loss = np.log1p(np.exp(-np.clip(mixed, -80, 80)))
        total[text] -= np.add.reduceat(loss, np.cumsum(sizes) - sizes, dtype=np.float64)
    return total / np.log(10)


def score_texts(documents: DataFrame, counts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every whole text with the models in ``counts`` (see ``count_corpus``, saved).

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the log10 probability of the text by context mixing,
    ``base_score`` that of its words taken singly.  NULL counts as empty.  The
    ``frequent_words`` commonest words are looked up in place; the others meet
    their counts in a join.
    """
    spark = documents.sparkSession
    words = counts.where("kind = 'word'").select("key", "n")
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, below = sums[0], np.log10(sums[0] + 0.1 * (sums[1] + 1))
    common = words.orderBy(F.desc("n"), "key").limit(frequent_words).toArrow()
    known = dict(zip(common.column("key").to_pylist(), (np.log10(common.column("n").to_numpy() + 0.1) - below).tolist(), strict=True))
    shipped = spark.sparkContext.broadcast(known)
    parts, groups = _groups(documents)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part")
    dealt = saved(documents.select("doc_id", "text", part).repartition("part").sortWithinPartitions("part"), "dealt")
    needed = _counts_of_parts(dealt, counts, groups)

    def score(documents: pa.Table, needed: pa.Table) -> pa.Table:
        known = shipped.value
        keys, n = (np.concatenate([np.zeros(0, np.int64), *(read(c.as_py()) for c in needed.column(name))])
                   for name, read in (("keys", _unpacked_keys), ("n", _unpacked)))
        keys, first = np.unique(keys, return_index=True)
        counted = decision_counts(keys, n[first])
        hashed: dict[bytes, int] = {}
        texts = [(t.as_py() or "").encode() for t in documents.column("text")]
        n, base, rare = [], [], []
        for text in texts:
            if len(hashed) > 200_000:
                hashed.clear()
            hashes = [hashed[w] if w in hashed else hashed.setdefault(w, _word_hash(w)) for w in _words(text)]
            found = [known.get(h) for h in hashes]
            n.append(len(hashes))
            base.append(sum(p for p in found if p is not None))
            rare.append([h for h, p in zip(hashes, found, strict=True) if p is None])
        return pa.table({"doc_id": documents.column("doc_id"), "n_tokens": pa.array(n, pa.int64()), "base": pa.array(base, pa.float64()),
                         "rare": pa.array(rare, pa.list_(pa.int64())), "score": text_scores(texts, counted)})

    scored = saved(dealt.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(
        score, "doc_id long, n_tokens long, base double, rare array<long>, score double"), "scored")
    per_word = F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(below)
    rest = (scored.select("doc_id", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("doc_id")
            .agg(F.sum(per_word).alias("more"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    return scored.join(rest, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def is_held_out() -> Column:
    """True for documents that the models do not learn from: a tenth, by the id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, from models of the documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = saved(count_corpus(documents.where(~is_held_out())), "corpus-counts")
    scored = score_texts(documents, counts)
    return scored.select("doc_id", is_held_out().alias("held_out"), *scored.columns[1:])
