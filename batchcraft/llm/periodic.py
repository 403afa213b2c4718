"""Passages that repeat the same words over and over, with any period.

A run of period q equals itself shifted by q words.  So some block of it occurs
again q words later.  Blocks of 8, 16, 32, ... words are compared with all places
in the stretch behind them, up to twice their length away.  For each place, the
sum of squared differences between word codes comes out of one convolution, done
in integers modulo a prime (a number-theoretic transform).  Where the sum is zero
the block occurs again, and that distance is followed to both sides as far as it
holds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.slices import by_text_size

MIN_WORDS = 24
MIN_PERIODS = 3
RUNS = "array<struct<start:long,length:long,period:long>>"

# 3 * 2^18 + 1, with a generator of its multiplicative group.  It exceeds every sum
# of squared differences, and sums of 64 products stay below 2^53, so that matrix
# products of doubles are exact.
_PRIME, _GENERATOR = 786433, 10
_FIRST_BLOCK, _LONGEST_BLOCK = 8, 2048
_CODES = 16
_AT_ONCE = 1 << 18
_BLOCKS_WAITING = 1 << 21
_TEXT_BYTES = 1 << 23


def _rest(x: np.ndarray) -> np.ndarray:
    """The remainder modulo the prime nearest to zero."""
    return x - np.rint(x * (1 / _PRIME)) * _PRIME


class _Transform:
    """Number-theoretic transform of rows of ``size`` numbers, as two rounds of small matrix products."""

    def __init__(self, size: int):
        self.shape = n1, n2 = 1 << (size.bit_length() // 2), size >> (size.bit_length() // 2)
        root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
        power = np.ones(size)
        for k in range(1, size):
            power[k] = power[k - 1] * root % _PRIME
        turn = np.outer(np.arange(n1), np.arange(n2)) % size
        outer = np.outer(np.arange(n1), np.arange(n1)) * n2 % size
        inner = np.outer(np.arange(n2), np.arange(n2)) * n1 % size
        share = pow(size, -1, _PRIME)
        self.ahead = [_rest(power[k]) for k in (outer, turn, inner)]
        self.back = [_rest(power[-k % size]) for k in (outer, turn, inner)]
        self.back[1] = _rest(self.back[1] * share)

    def forward(self, rows: np.ndarray) -> np.ndarray:
        outer, turn, inner = self.ahead
        return _rest(_rest(_rest(outer @ rows.reshape(-1, *self.shape)) * turn) @ inner)

    def inverse(self, rows: np.ndarray) -> np.ndarray:
        outer, turn, inner = self.back
        return _rest(outer @ _rest(_rest(rows @ inner) * turn)).reshape(len(rows), -1)


_transform = cache(_Transform)


def _recurring_blocks(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which a block occurs again, for all texts (from ``offsets``) side by side.

    Words can share a code, so some of these blocks only look alike.
    """
    length = np.diff(offsets)
    padded = np.append(codes, np.zeros(4 * _LONGEST_BLOCK))
    squares = np.concatenate([[0], np.cumsum(padded ** 2)])
    scale = _FIRST_BLOCK
    while MIN_PERIODS * scale <= length.max(initial=0):
        long = np.flatnonzero(length >= max(MIN_WORDS, MIN_PERIODS * scale))
        size = min(scale, _LONGEST_BLOCK)
        per_text = length[long] // scale
        starts = np.repeat(offsets[long] - (np.cumsum(per_text) - per_text) * scale, per_text) + np.arange(per_text.sum()) * scale
        end = np.repeat(offsets[long + 1], per_text)
        transform, steps = _transform(2 * size), np.arange(2 * size)
        # The smallest blocks also look at shorter distances, as no smaller ones do.
        for gap in range(1 if scale == _FIRST_BLOCK else scale, 2 * scale, size):
            fits = starts + gap + size <= end
            at_all, end_all = starts[fits], end[fits]
            for k in range(0, len(at_all), max(1, _AT_ONCE // size)):
                at, stop = at_all[k:k + max(1, _AT_ONCE // size)], end_all[k:k + max(1, _AT_ONCE // size)]
                block = np.zeros((len(at), 2 * size))
                block[:, -steps[:size]] = padded[at[:, None] + steps[:size]]
                window = padded[(at + gap)[:, None] + steps]
                products = transform.inverse(_rest(transform.forward(block) * transform.forward(window)))[:, :size]
                later = (at + gap)[:, None] + steps[:size]
                own = (squares[at + size] - squares[at])[:, None]
                same = (_rest(own + squares[later + size] - squares[later] - 2 * products) == 0) & (later + size <= stop[:, None])
                row, step = np.nonzero(same)
                yield at[row], gap + step
        scale *= 2


def _extended(words: np.ndarray, at: np.ndarray, distance: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """How far words equal those ``distance`` later, from ``at`` on and before it.

    Strings of 1, 2, 4, ... words are numbered by content, so equal stretches are
    crossed in few steps, however long they are.
    """
    names = [words]
    while 2 << len(names) <= 2 * longest:
        size, last = 1 << (len(names) - 1), names[-1]
        names.append(np.unique(last[:-size] * (last.max() + 1) + last[size:], return_inverse=True)[1])
    ahead, back = np.zeros_like(at), np.zeros_like(at)
    for level in range(len(names) - 1, -1, -1):
        name, size = names[level], 1 << level
        here = at + ahead
        fits = here + distance < len(name)
        ahead += size * (fits & (name[np.where(fits, here, 0)] == name[np.where(fits, here + distance, 1)]) & fits)
        here = at - back - size
        fits = (here >= 0) & (here + distance < len(name))
        back += size * (fits & (name[np.where(fits, here, 0)] == name[np.where(fits, here + distance, 0)]))
    return ahead, back


def _runs_at(words: np.ndarray, offsets: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The runs (text, start, length, period) that recurring blocks belong to, where long enough."""
    text = np.searchsorted(offsets, at, side="right") - 1
    # Only texts with such blocks are looked at again; a number of its own ends each of them.
    used, place = np.unique(text, return_inverse=True)
    length = np.diff(offsets)[used]
    begin = np.cumsum(length + 1) - length - 1
    joined = np.full((length + 1).sum(), -1, np.int64)
    ends = begin + length
    joined[ends] = int(words.max(initial=0)) + 1 + np.arange(len(used))
    joined[joined < 0] = words[np.repeat(offsets[used] - begin + np.arange(len(used)), length) + np.arange(length.sum())]
    ahead, back = _extended(joined, at - offsets[text] + begin[place], distance, int(length.max(initial=1)))
    size = back + distance + ahead
    real = size >= np.maximum(MIN_WORDS, MIN_PERIODS * distance)
    return _smallest_periods(np.stack([text, at - offsets[text] - back, size, distance], axis=1)[real])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once: multiples of its period give the same one."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.any(np.diff(runs[:, :3], axis=0, prepend=-1) != 0, axis=1)]


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs in many texts: rows of (text, start, length, smallest period), sorted by text, start and period.

    ``words`` holds a number per word, equal for equal words, and ``offsets`` where
    each text begins, with the end of the last.  A run has at least ``MIN_WORDS``
    words and ``MIN_PERIODS`` periods and cannot be extended.
    """
    codes = np.random.default_rng(0).integers(0, _CODES, int(words.max(initial=0)) + 1).astype(np.float64)[words]
    runs, waiting, n_waiting = [np.zeros((0, 4), np.int64)], [], 0
    for found in itertools.chain(_recurring_blocks(codes, offsets), [None]):
        if waiting and (found is None or n_waiting > _BLOCKS_WAITING):
            runs.append(_runs_at(words, offsets, *(np.concatenate(x) for x in zip(*waiting, strict=True))))
            waiting, n_waiting = [], 0
        if found:
            waiting.append(found)
            n_waiting += len(found[0])
    runs = _smallest_periods(np.concatenate(runs))
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with their ``runs`` and the text ``collapsed`` to one period of each.

    Words end at ASCII white space.  ``runs`` are sorted by start, counted in words
    from 0, then by period.  ``collapsed`` has all words, joined by single spaces,
    but those that a run contains after its first period.  NULL texts have no words.
    All columns are kept; older ones named ``runs`` or ``collapsed`` are replaced.
    """
    kept = documents.drop("runs", "collapsed")
    schema = kept.withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit("")}).schema

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_text_size(batches, _TEXT_BYTES):
            words = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), "").cast(pa.large_string()))
            text, words = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
            filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            text, words = text[filled], words.filter(pa.array(filled)).dictionary_encode()
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1))
            runs = find_runs(words.indices.to_numpy(), offsets)
            change = np.zeros(len(text) + 1, np.int64)
            first = offsets[runs[:, 0]] + runs[:, 1]
            np.add.at(change, first + runs[:, 3], 1)
            np.add.at(change, first + runs[:, 2], -1)
            stays = np.cumsum(change)[:-1] == 0
            at = np.searchsorted(text[stays], np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), words.filter(pa.array(stays)).dictionary_decode().cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(
                pa.array(np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])),
                pc.binary_join(lists, " ")], names=[*part.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(collapse, schema)


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and checksums of all runs and the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    smallest period.
    """
    found = collapse_runs(documents.select("doc_id", "text"))
    best = F.aggregate("runs", F.lit(None).cast(RUNS[6:-1]), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.call_function("div", 1000 * F.col("best.length"), F.col("best.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
