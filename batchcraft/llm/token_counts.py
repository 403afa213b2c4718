"""Exact token counts of whole texts for a byte-level BPE vocabulary.

A text is cut at every blank that a word follows, where no token can span.
Most pieces are whole vocabulary entries.  Which of these encode alone as one
token is proved once, by encoding the vocabulary itself, so such pieces need
no merging.  The others are merged once each and remembered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED = 1_000_000
# How byte-level BPE cuts texts before merging: contractions, words, numbers,
# marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if
    it prints, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict:
    """What tasks need of a tokenizer file: its text, and the words after a blank
    that are proved to be one token alone, with their ids."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    before = spec["pre_tokenizer"] or {}
    if (spec["model"]["type"], before.get("type"), before.get("add_prefix_space"), spec["normalizer"]) != (
            "BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters = _byte_letters()
    words = {}
    for token, number in spec["model"]["vocab"].items():
        raw = bytes(letters[c] for c in token if c in letters)
        if raw[:1] == b" " and len(raw) == len(token):
            try:
                words[raw.decode()] = number
            except UnicodeDecodeError:
                continue
    names = [w for w in words if len(w) > 1 and not w[1].isspace()]
    encoded = Tokenizer.from_str(text).encode_batch(names, add_special_tokens=False)
    return {"text": text, "whole": {w[1:]: words[w] for w, e in zip(names, encoded, strict=True)
                                    if e.ids == [words[w]]}}


class Pieces(dict):
    """Token ids (little-endian, 4 bytes each) of pieces that follow a blank; None for
    pieces where the text must be cut otherwise."""

    def __init__(self, vocabulary: dict):
        spec = json.loads(vocabulary["text"])
        letters = _byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): number for token, number in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.merge = tiktoken.Encoding("merge", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.whole_text = Tokenizer.from_str(vocabulary["text"])
        self.known = {w: np.uint32(i).tobytes() for w, i in vocabulary["whole"].items()}
        super().__init__(self.known)

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) > REMEMBERED + len(self.known):
            self.clear()
            self.update(self.known)
        if not piece or piece[0].isspace():
            value = None
        else:
            value = np.array(self.merge(" " + piece), "<u4").tobytes()
        self[piece] = value
        return value

    def ids(self, text: str) -> bytes:
        """Ids of a whole text.  Special strings count as their special token."""
        if not any(s in text for s in self.special):
            head, *rest = text.split(" ")
            found = [self[p] for p in rest]
            if None not in found:
                return np.array(self.merge(head), "<u4").tobytes() + b"".join(found)
        return np.array(self.whole_text.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_READY: dict[str, Pieces] = {}


def pieces_of(vocabulary: dict) -> Pieces:
    """The process's piece table for a vocabulary, kept between tasks."""
    if vocabulary["text"] not in _READY:
        _READY.clear()
        _READY[vocabulary["text"]] = Pieces(vocabulary)
    return _READY[vocabulary["text"]]


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` with ``n_tokens``, the exact token count of each whole text.

    NULL counts as empty and has no tokens.  An older column ``n_tokens`` is
    replaced.
    """
    kept = documents.drop("n_tokens")
    shipped = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shipped.value)
        for batch in batches:
            n = [len(pieces.ids(t.as_py() or "")) // 4 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())],
                                             names=[*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(count, kept.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, tokenizer_path(tokenizer_dir)).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
