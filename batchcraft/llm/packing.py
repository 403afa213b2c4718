"""Documents packed into fixed-length token sequences.

Which lengths share a sequence depends only on how many pieces have each
length, so the plan is made from that histogram, which never exceeds the
sequence length, and covers all pieces at once.  A sequence is filled greedily,
longest piece first.  Then its smallest piece gives way to two unpacked ones if
they fill the gap better.  Each such pattern is repeated as often as the counts
allow.  Pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.components import saved
from batchcraft.llm.token_counts import pieces_of, read_vocabulary, tokenizer_path

MAX_TOKENS = 2048
END_ID = 0
_BUCKET_ROWS = 50_000


def token_pieces(documents: DataFrame, path: str, max_tokens: int = MAX_TOKENS,
                 end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Token pieces of every whole text, each ended by ``end_id``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``with_ids``,
    ``ids`` (array of int).  Only texts above ``max_tokens`` are cut; then all
    pieces but the first have exactly that length.  NULL counts as empty.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces_of(shipped.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = table.ids(text.as_py() or "") + end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // max_tokens)):
                    stop = start + ((n - 1) % max_tokens + 1 if piece == 0 else max_tokens)
                    part = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part))
                    start = stop
            if rows:
                doc, piece, start, length, crc, parts = zip(*rows, strict=True)
                out = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
                    out.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(parts), np.int32))))
                yield pa.RecordBatch.from_arrays(out, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[Counter, int]]:
    """Patterns (pieces per length) and how many sequences follow each one, using up ``counts``."""
    left = np.zeros(max_tokens + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free = left.copy()
        bin_, gap = Counter(), max_tokens
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            longest = int(fits[-1])
            bin_[longest] += 1
            free[longest] -= 1
            gap -= longest
        if gap and bin_.total() > 1:
            smallest = min(bin_)
            room = gap + smallest
            lengths = np.flatnonzero(free[:room])
            # The longest partner of each candidate that still fits, itself only if there are two.
            partner = np.searchsorted(lengths, np.minimum(room - lengths, lengths), side="right") - 1
            alone = (partner >= 0) & (lengths[partner] == lengths) & (free[lengths] < 2)
            partner = partner - alone
            total = np.where(partner >= 0, lengths + lengths[partner], 0)
            if total.size and total.max() > smallest:
                best = int(total.argmax())
                bin_ = bin_ - Counter([smallest]) + Counter([int(lengths[best]), int(lengths[partner[best]])])
        times = min(int(left[length]) // n for length, n in bin_.items())
        for length, n in bin_.items():
            left[length] -= n * times
        plan.append((bin_, times))
    return plan


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``max_tokens``.

    ``pieces`` needs ``doc_id, piece, length`` and is read more than once.  Every
    piece gets a place, equal rows too, and each sequence is filled from 0
    without gaps.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 0 < length <= max_tokens for length in counts):
        raise ValueError(f"pieces must have 1 to {max_tokens} tokens")
    spans: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    taken, sequence = Counter(), 0
    for bin_, times in plan_sequences(counts, max_tokens):
        offset = 0
        for length, n in sorted(bin_.items(), reverse=True):
            spans[length].append((taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    table = {length: np.array(rows, np.int64) for length, rows in spans.items()}

    # Ranks are counted in buckets, so that one frequent length is not one task's work.
    buckets = sum(counts.values()) // _BUCKET_ROWS + 1
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = (dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("_bucket"))
                              - F.col("count")).alias("_before")))
    own = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    ranked = (dealt.withColumn("_rank", own).join(before, ["length", "_bucket"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before") - 1).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            out = np.zeros((2, len(rank)), np.int64)
            for one in np.unique(length):
                at = np.flatnonzero(length == one)
                first, sequence, n, offset = table[int(one)][
                    np.searchsorted(table[int(one)][:, 0], rank[at], side="right") - 1].T
                step = rank[at] - first
                out[:, at] = sequence + step // n, offset + step % n * one
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out[0]), pa.array(out[1])],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves: ``sequence_id, ids`` from packed pieces with ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's token pieces in sequences of at most 2048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(saved(token_pieces(documents, tokenizer_path(tokenizer_dir), with_ids=False), "pieces"))
