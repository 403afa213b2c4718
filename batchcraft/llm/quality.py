"""Document quality from line labels.

A linear-chain conditional random field labels every line of a text good or
bad.  A line is described by its own make-up (letters, digits, symbols,
repeated words, length) and that of the lines before and after it.  The
probability that a line is good comes from the forward-backward recursion over
the whole document.  The document's score is the mean of these probabilities,
weighted by line length.

Only documents carry labels, so training gives each line its document's label.
The model is fitted on a bounded sample of labelled documents; every document
is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.slices import by_text_size

SAMPLE_DOCS = 3000
THRESHOLD = 0.7
# Features take about 25 bytes of memory for a byte of text, so that much text is looked at together.
TEXT_BYTES = 500_000

# Byte classes: 1 lower case, 2 capitals, 3 digits, 4 blanks, 5 full stops and
# commas, 6 other ASCII marks; bytes of non-ASCII letters count as lower case.
_CLASSES = np.full(256, 6, np.uint8)
_CLASSES[[*range(97, 123), *range(128, 256)]] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[9, 10, 11, 12, 13, 32]] = 4
_CLASSES[[44, 46]] = 5
# Any mixing function does: words with equal letters get equal sums.
_LETTER_CODES = (np.arange(256, dtype=np.uint64) + 1) ** 5 * np.uint64(2654435761) % np.uint64(1 << 40)

N_OWN = 9


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its len + 1 offsets; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths in bytes, and lines per document.

    Every document has at least one line, which may be empty.
    """
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    doc_of_break = np.searchsorted(offsets, breaks, side="right") - 1
    counts = np.bincount(doc_of_break, minlength=len(column)).astype(np.int64) + 1
    last = np.cumsum(counts) - 1
    is_last = np.zeros(counts.sum(), bool)
    is_last[last] = True
    ends = np.empty(len(is_last), np.int64)
    ends[is_last], ends[~is_last] = offsets[1:], breaks
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[np.concatenate([[0], last[:-1] + 1])] = offsets[:-1]
    lengths = ends - starts
    kinds = _CLASSES[data]

    def between(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[ends] - total[starts]

    own = np.zeros((len(ends), N_OWN), np.float32)
    size = np.maximum(lengths, 1)
    for k in range(1, 7):
        own[:, k - 1] = between(kinds == k) / size
    # A word equals the one before it: the sign of repeated filler.
    blank = kinds == 4
    opens = np.concatenate([[False], blank])[:len(data)]
    new_text = offsets[:-1][np.diff(offsets) > 0]
    opens[new_text] = True
    first = np.flatnonzero(~blank & opens)
    repeated = np.zeros(len(data), bool)
    if len(first):
        sums = np.add.reduceat(np.where(blank, np.uint64(0), _LETTER_CODES[data]), first)
        # Not across texts, so that no text's features depend on those beside it.
        text = np.searchsorted(new_text, first, side="right")
        repeated[first[1:][(sums[1:] == sums[:-1]) & (text[1:] == text[:-1])]] = True
    words = np.zeros(len(data), bool)
    words[first] = True
    n_words = between(words)
    own[:, 6] = between(repeated) / np.maximum(n_words, 1)
    own[:, 7] = np.log1p(lengths) / 8
    own[:, 8] = np.minimum(lengths / np.maximum(n_words, 1), 30) / 30
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[np.concatenate([[0], last[:-1] + 1])] = 0
    after[last] = 0
    return np.hstack([own, own ** 2, before, after]).astype(np.float32), lengths, counts


@dataclass
class LineModel:
    """Weights of the line chain: one per feature, a bias, the gain when two
    neighbouring lines agree, and the features' means and spreads."""

    weights: np.ndarray
    bias: float
    agree: float
    mean: np.ndarray
    spread: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and that it agrees with the next one."""
        return _forward_backward(((features - self.mean) / self.spread) @ self.weights + self.bias,
                                 self.agree, counts)


def _forward_backward(unary: np.ndarray, agree: float, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of a two-label chain, for all documents side by side.

    ``unary`` and the messages are log odds of good against bad.
    """
    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(agree + odds, 0) - np.logaddexp(odds, agree)

    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    ahead, back = np.zeros_like(unary), np.zeros_like(unary)
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        ahead[at] = passed(unary[at - 1] + ahead[at - 1])
    for t in range(1, len(active)):
        at = starts[:active[t]] + sizes[:active[t]] - 1 - t
        back[at] = passed(unary[at + 1] + back[at + 1])
    good = 1 / (1 + np.exp(-np.clip(unary + ahead + back, -50, 50)))
    left = unary + ahead
    right = np.append((unary + back)[1:], 0)
    same = np.logaddexp(left + right, 0) + agree
    return good, np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))


def fit_lines(features: np.ndarray, counts: np.ndarray, labels: np.ndarray,
              steps: int = 300, penalty: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights by gradient ascent; ``labels`` has one 0 or 1 per document.

    Both classes and all documents weigh the same, whatever their length.
    """
    mean, spread = features.mean(0), features.std(0) + 1e-3
    x = (features - mean) / spread
    y = np.repeat(labels, counts).astype(np.float64)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weight = np.repeat(share / counts, counts)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(counts) - 1] = False
    w = np.zeros(x.shape[1] + 2)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        good, same = _forward_backward(x @ w[:-2] + w[-2], w[-1], counts)
        miss = weight * (y - good)
        grad = np.concatenate([miss @ x, [miss.sum(), (weight * (1 - same))[inner].sum()]])
        grad -= penalty * w * np.append(np.ones(len(w) - 1), 20)
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad ** 2
        w += 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(w[:-2], float(w[-2]), float(w[-1]), mean, spread)


def train_quality(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineModel:
    """Fit the line model on at most ``sample_docs`` labelled documents.

    ``documents`` has ``doc_id, text``; ``labels`` has ``doc_id, quality``.
    Rows without a label are ignored.  The sample is the documents with the
    smallest id hashes, so it is the same on every run.  Without labels of
    both kinds every line counts as good.
    """
    chosen = (labels.select("doc_id", "quality").where("quality in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_text_size(batches, TEXT_BYTES):
            x, _, counts = line_features(part.column("text"))
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_pydict({
                "quality": part.column("quality").cast(pa.int32()),
                "n_lines": pa.array(counts),
                "features": pa.array([x[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)]),
            })

    # At most sample_docs ids: small enough for every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(describe, "quality int, n_lines long, features binary").toArrow())
    quality = rows.column("quality").to_numpy()
    width = 4 * N_OWN
    if len(set(quality)) < 2:
        return LineModel(np.zeros(width), 4.0, 0.0, np.zeros(width), np.ones(width))
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, width)
    return fit_lines(x, rows.column("n_lines").to_numpy(), quality)


def score_quality(documents: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    All columns are kept; older columns named ``score`` or ``predicted`` are
    replaced.  Every line of every text counts.  NULL and empty texts are one
    empty line.
    """
    kept = documents.drop("score", "predicted")
    schema = kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_text_size(batches, TEXT_BYTES):
            x, lengths, counts = line_features(part.column("text"))
            good, _ = model.marginals(x, counts)
            starts = np.cumsum(counts) - counts
            weights = lengths + 1.0
            scores = np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(score, schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that models may learn from; a quarter is held out by the id's checksum."""
    return labels.where(~is_held_out())


def is_held_out():
    """True for documents whose label never trains a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and predicted label of every document, from a model of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality(documents, training_labels(labels))
    return (score_quality(documents.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "score", "predicted"))
