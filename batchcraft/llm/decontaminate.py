"""Benchmark passages inside documents, found exactly.

An item's windows are its runs of ten consecutive words.  A window can only
occur where its rarest word occurs, so each window is looked up by that word
alone, after counting the benchmark's words over all documents.  The word's
place in the window then fixes where the window would have to lie in the
document.  If it fits there, the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.components import saved

WINDOW_WORDS = 10
BROADCAST_ROWS = 200_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case; every non-ASCII sign counts as a letter."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower()), _NOT_WORD), "")


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is known to be small; Spark shuffles it otherwise."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``window`` (their words) and ``items`` that hold it.

    An item with fewer words than ``size``, but not none, is one window.
    """
    return (benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))),
                lambda k: F.slice("words", k, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def by_rarest_word(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``windows`` with their rarest ``word`` in ``documents`` and its place ``at`` in the window.

    Windows with a word that no document has cannot occur and are left out.
    """
    placed = windows.select("window", "items", F.posexplode("window").alias("at", "word"))
    vocabulary = saved(placed.select("word").distinct(), "benchmark-words")
    counts = (documents.select(F.explode(words(F.col("text"))).alias("word"))
              .join(_small(vocabulary), "word").groupBy("word").count())
    counts = vocabulary.join(counts, "word", "left").select("word", F.coalesce("count", F.lit(0)).alias("n"))
    first = Window.partitionBy("window").orderBy("n", "word", "at")
    return (placed.join(counts, "word").withColumn("rank", F.row_number().over(first))
            .where("rank = 1 and n > 0").drop("rank", "n"))


def find_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window in a document: ``doc_id, start, length, items``.

    The comparison happens where the document's words are, so no text is
    shuffled.
    """
    start = F.col("pos") - F.col("at")
    length = F.size("window")
    return (documents.select("doc_id", words(F.col("text")).alias("words"))
            .select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
            .join(_small(windows), "word")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", start + 1, length) == F.col("window"))
            .select("doc_id", start.alias("start"), length.alias("length"), "items"))


def _covered(spans: Column) -> Column:
    """Words covered by sorted spans (start, length), each counted once."""
    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(F.greatest(so_far["end"], end).alias("end"),
                        (so_far["n"] + F.greatest(end - F.greatest(so_far["end"], span["start"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda s: s["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` per document.

    ``n_hit`` counts the words that lie in any occurrence of a window, and
    ``items`` lists the benchmark items found, sorted as strings.  NULL texts
    have no words.  Repeated benchmark rows change nothing.
    """
    windows = saved(by_rarest_word(benchmark_windows(benchmark, size), documents), "windows")
    found = (find_windows(documents, windows).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
                  F.collect_set("items").alias("items"))
             .select("doc_id", _covered(F.col("spans")).alias("n_hit"), F.array_sort(F.array_distinct(
                 F.transform(F.flatten("items"), lambda i: i.cast("string")))).alias("items")))
    sizes = documents.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
