"""Conversations as training text with a loss mask.

Each turn reads ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.
Texts may hold such marks themselves: every ``<|`` inside a text is written
``<||``, so only real marks start with ``<|`` and another sign, and reading back
gives the exact text.

Turns are put together column by column: numpy computes where each header and
text goes, and copies all of them into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_COPY_BYTES = 1 << 22


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def assemble(parts: list[str | pa.Array], rows: int) -> pa.Array:
    """Concatenate constants and string columns row by row into one string column."""
    columns = [_content(p if isinstance(p, pa.Array) else pa.array([p])) for p in parts]
    lengths = np.stack([np.broadcast_to(np.diff(offsets), rows) for _, offsets in columns], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    places = ends - lengths
    out = np.empty(ends[-1, -1], np.uint8)
    for k, (raw, offsets) in enumerate(columns):
        sources = np.broadcast_to(offsets[:-1], rows)
        # Index arrays take eight times the bytes they copy, so copy a few megabytes at a time.
        done = np.concatenate([[0], np.cumsum(lengths[:, k])])
        first = 0
        while first < rows:
            stop = max(first + 1, int(np.searchsorted(done, done[first] + _COPY_BYTES, "right")) - 1)
            size, source, place = lengths[first:stop, k], sources[first:stop], places[first:stop, k]
            if stop == first + 1:
                out[place[0]:place[0] + size[0]] = raw[source[0]:source[0] + size[0]]
            else:
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                out[np.repeat(place, size) + within] = raw[np.repeat(source, size) + within]
            first = stop
    offsets = np.concatenate([[0], ends[:, -1]]).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(out))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as training text: ``conv_id, turn, formatted, loss_start, loss_end``.

    A conversation's text is its turns' ``formatted`` in order of ``turn``, then
    of ``formatted`` where turns are equal.  The model learns the code points
    from ``loss_start`` up to ``loss_end``: the text of assistant turns, without
    marks.  NULL texts and roles count as empty.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            role, text = (pc.replace_substring(pc.fill_null(batch.column(c).cast(pa.string()), ""), "<|", "<||")
                          for c in ("role", "text"))
            header = pc.replace_substring(role, "\n", "<|n|>")
            start = pc.add(pc.utf8_length(header).cast(pa.int64()), len(START) + 1)
            size = pc.if_else(pc.equal(role, "assistant"), pc.utf8_length(text).cast(pa.int64()), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"),
                 assemble([START, header, "\n", text, END], batch.num_rows), start, pc.add(start, size)],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        write, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in formatted text, exactly as they were before."""
    return [(role.replace("<|n|>", "\n").replace("<||", "<|"), text.replace("<||", "<|"))
            for role, text in _TURN.findall(formatted)]


def conversation_checksums(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each one up, to compare with its source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  The first digest covers role, new line, text, new line of
    each turn; the second covers the text under the loss mask.  Turns stream
    through the digests in order, so a conversation of any length needs no more
    memory than one batch.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if now is None or now[0] != conv_id:
                    if now is not None:
                        done.append(now)
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                learnt = text[start:end].replace("<||", "<|")
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += len(text)
            if done:
                yield _rows(done)
                done = []
        if now is not None:
            yield _rows([now])

    return ordered.mapInArrow(sum_up, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def _rows(done: list[list]) -> pa.RecordBatch:
    conv_id, n_turns, turns, loss_chars, loss, chars = zip(*done, strict=True)
    return pa.RecordBatch.from_pydict({
        "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": [h.hexdigest() for h in turns],
        "loss_chars": loss_chars, "loss_sha256": [h.hexdigest() for h in loss], "formatted_chars": chars})
