"""How far the sources of a language differ in the terms they use.

Texts repeat most of what stands between white space.  So these chunks are
counted first, document by document.  Then every distinct chunk of the whole
corpus is cut into terms once, and its counts are handed on to its terms.

Groups are compared by their shares of each term, in billionths and with one
added to every count, so that all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.components import saved
from batchcraft.llm.slices import by_text_size

_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
TOP_TERMS = 200
_TEXT_BYTES = 1 << 24


def number_sources(documents: DataFrame) -> DataFrame:
    """``lang, source, lang_no, source_no``: all sources of all languages, with small numbers; NULL counts as empty text."""
    found = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    # A row per source fits one task.
    number = F.dense_rank().over(Window.orderBy("lang", "source"))
    return found.withColumns({"lang_no": F.dense_rank().over(Window.orderBy("lang")), "source_no": number})


def count_chunks(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """What stands between ASCII white space, counted: ``chunk, uses``.

    A chunk has several rows, one per part of the table at least.  ``uses`` packs
    records (see ``_USE``) with its occurrences in each document.  Where three or
    more documents of a language hold it, there is one record for each source,
    without a document's number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partition and position number the documents: a repeated task gives the same numbers again.
        seen = TaskContext.get().partitionId() << 40
        for part in by_text_size(batches, _TEXT_BYTES):
            lang, source = (part.column(c).to_numpy() for c in ("lang_no", "source_no"))
            chunks = pc.ascii_split_whitespace(part.column("text").cast(pa.large_string()))
            document = pc.list_parent_indices(chunks).to_numpy()
            chunks = pc.list_flatten(chunks).dictionary_encode()
            code, chunks = chunks.indices.to_numpy(), chunks.dictionary
            filled = pc.not_equal(chunks, "").to_numpy(zero_copy_only=False)[code]
            found, times = np.unique(code[filled].astype(np.int64) * part.num_rows + document[filled], return_counts=True)
            code, document = found // part.num_rows, found % part.num_rows
            uses = np.zeros(len(found), _USE)
            uses["lang"], uses["source"], uses["n"], uses["document"] = lang[document], source[document], times, seen + document
            code, uses = _merged(code, uses)
            starts = _starts(code)
            yield pa.RecordBatch.from_arrays([
                chunks.take(pa.array(code[starts])).cast(pa.string()), _packed(uses, starts)], names=["chunk", "uses"])
            seen += part.num_rows

    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source"))).join(sources, ["lang", "source"])
    return texts.select("text", "lang_no", "source_no").mapInArrow(count, "chunk string, uses binary")


_USE = np.dtype([("lang", "<i4"), ("source", "<i4"), ("n", "<i8"), ("document", "<i8")])


def _packed(uses: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for the records from each start to the next."""
    ends = np.append(starts, len(uses)).astype(np.int32) * _USE.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(uses.tobytes())])


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All records, and the row of each."""
    uses = np.frombuffer(b"".join(column.to_pylist()), _USE)
    return uses, np.repeat(np.arange(len(column)), pc.binary_length(column).to_numpy() // _USE.itemsize)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never part equal ones."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            last = pc.index(table.column(key), table.column(key)[-1]).as_py()
            if last:
                yield table.slice(0, last)
            held = table.slice(last)
    if held:
        yield held


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    return np.flatnonzero(np.any([np.diff(c, prepend=c[:1] - 1) != 0 for c in columns], axis=0))


def _merged(row: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records added up per row, source and document, sorted by row and source.

    Where a row has three documents of a language, their numbers go.
    """
    for last in (False, True):
        order = np.lexsort((uses["document"], uses["source"], row))
        row, uses = row[order], uses[order]
        starts = _starts(row, uses["source"], uses["document"])
        n = np.add.reduceat(uses["n"], starts) if len(starts) else uses["n"]
        row, uses = row[starts], uses[starts]
        uses["n"] = n
        if not last:
            # Sources are numbered language by language.
            starts = _starts(row, uses["lang"])
            documents = np.add.reduceat(np.where(uses["document"] < 0, 3, 1), starts) if len(starts) else starts
            uses["document"][np.repeat(documents >= 3, np.diff(starts, append=len(uses)))] = -1
    return row, uses


def cut_chunks(chunks: DataFrame) -> DataFrame:
    """``term, uses``: every distinct chunk cut into its terms once, each with all uses of the chunk.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "chunk"):
            names = table.column("chunk").combine_chunks().dictionary_encode()
            uses, row = _unpacked(table.column("uses"))
            row, uses = _merged(names.indices.to_numpy().astype(np.int64)[row], uses)
            packed = _packed(uses, _starts(row))
            terms = pc.split_pattern_regex(pc.ascii_lower(names.dictionary), _BETWEEN_TERMS)
            chunk, terms = pc.list_parent_indices(terms), pc.list_flatten(terms)
            filled = pc.not_equal(terms, "")
            yield pa.RecordBatch.from_arrays([terms.filter(filled), packed.take(chunk.filter(filled))], names=["term", "uses"])

    return chunks.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(cut, "term string, uses binary")


def count_terms(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, term, source, n``: occurrences of the terms that at least three documents of a language have."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "term"):
            names = table.column("term").combine_chunks().dictionary_encode()
            uses, row = _unpacked(table.column("uses"))
            row, uses = _merged(names.indices.to_numpy().astype(np.int64)[row], uses)
            # Without numbers: in three documents or more.
            row, uses = row[uses["document"] < 0], uses[uses["document"] < 0]
            yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(row)), pa.array(uses["source"].astype(np.int32)), pa.array(uses["n"])],
                                             names=["term", "source_no", "n"])

    terms = cut_chunks(count_chunks(documents, sources)).repartition("term").sortWithinPartitions("term")
    return terms.mapInArrow(add_up, "term string, source_no int, n long").join(sources, "source_no").select("lang", "term", "source", "n")


def _share(n: Column, total: Column) -> Column:
    """1 + floor(10^9 * (n + 1) / total), exact for any count."""
    wide = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(19,0)")
    return F.lit(1).cast("long") + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (wide(n) + 1), wide(total))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def compare_sources(documents: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per source of a language, its distance to every other source and the terms it uses more than the language does.

    Returns ``lang, source, part, item, value, rank``.  With shares p of the source
    and q of what it is compared with, a term's distance is floor((p - q)^2 / q).
    Part ``pair`` has each other source as ``item`` and the sum over all terms of
    the language as ``value``.  Part ``term`` has the ``top_terms`` terms with the
    greatest distance from the language's own shares, among those with p > q.
    Ranks start at 1; equal values rank by item.  NULL text, lang and source count
    as empty text, and repeated rows as documents of their own.  Other columns
    don't matter.
    """
    names = saved(number_sources(documents), "source_names")
    uses = saved(count_terms(documents, names), "terms")
    terms = uses.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    # One row per source: small tables from here on, unless stated otherwise.
    sources = saved(
        names.select("lang", "source").join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .fillna(0, ["n_terms", "total"]).withColumn("total", F.col("total") + F.col("n_terms"))
        .withColumn("unused", _share(F.lit(0), F.greatest("total", F.lit(1)))), "sources")
    shares = uses.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total")))

    other = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("q_unused"))
    pairs = sources.join(other, "lang").where("source != item")
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "unused", "q_unused"))
    # As if no term occurred in either source; then what changes for terms in one of them, and for those in both.
    neither = pairs.select("lang", "source", "item", (F.col("n_terms") * _apart(p0, q0)).alias("value"))
    by_share = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    first = by_share.join(pairs, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("times") * (_apart(p, q0) - _apart(p0, q0))).alias("value"))
    second = by_share.toDF("lang", "item", "q", "times").join(pairs, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("times") * (_apart(p0, q) - _apart(p0, q0))).alias("value"))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "unused")).alias("one"))
            .select("lang", "one", F.inline("one"))
            .select("lang", "source", "p", "unused", F.inline(F.transform("one", lambda o: F.struct(
                o["source"].alias("item"), o["p"].alias("q"), o["unused"].alias("q_unused"))))).where("source != item")
            .select("lang", "source", "item", (_apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0)).alias("value")))
    distances = neither.union(first).union(second).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    in_lang = (terms.join(sources.groupBy("lang").agg((F.sum("total") - F.sum("n_terms") + F.max("n_terms")).alias("total")), "lang")
               .select("lang", "term", _share(F.col("n"), F.col("total")).alias("q")))
    typical = (shares.join(in_lang, ["lang", "term"]).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), _apart(p, q).alias("value")))
    return _ranked(distances, "pair").union(_ranked(typical, "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
