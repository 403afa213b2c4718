"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, is written as Parquet
and read again, so a lost executor costs at most the running stage.  Ids may
repeat or be NULL, so the first stage gives every row a number of its own
(``row``), by which the others tell documents apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm import decontaminate, packing, quality, repeats, simhash, token_counts
from batchcraft.llm.components import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``row``, different in every row; saved if it had to be added."""
    if "row" in docs.columns:
        return docs
    return saved(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "rows")


def by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents with ``row`` in place of their ids, which move to ``own_id``."""
    return docs.withColumnsRenamed({"doc_id": "own_id", "row": "doc_id"})


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, fitted on the labelled ones, finds good."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    model = quality.train_quality(docs, quality.training_labels(labels))
    return quality.score_quality(docs.select(*COLUMNS), model).where("predicted = 1").select(
        *COLUMNS, F.monotonically_increasing_id().alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or without any id if the whole group has none.

    Rows that share an id are judged by their texts like any others.
    """
    docs = numbered(docs)
    groups = simhash.near_duplicates(spark, by_row(docs)).select(F.col("doc_id").alias("row"), "component_id")
    kept = (docs.select("doc_id", "row").join(groups, "row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row"))
    # Saved, its size is known: Spark then sends a small table to the texts instead of shuffling them.
    return docs.join(saved(kept, "kept"), "row").select(*COLUMNS, "row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once.

    A letter that is cut through goes whole.  Documents stay even if nothing is
    left of their text, and NULL texts stay NULL.
    """
    cut = F.col("n_removed") > 0
    return (repeats.remove_repeats(by_row(numbered(docs)), as_text=True)
            .withColumnsRenamed({"doc_id": "row", "own_id": "doc_id"})
            .withColumn("text", F.when(cut, F.col("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*COLUMNS, "row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    docs = numbered(docs)
    hit = decontaminate.contamination(by_row(docs), benchmark).where("n_hit > 0").select(F.col("doc_id").alias("row"))
    return docs.join(saved(hit, "contaminated"), "row", "left_anti").select(*COLUMNS, "row")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of at most 2048 tokens."""
    return packing.pack(saved(packing.token_pieces(docs, token_counts.tokenizer_path()), "pieces"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; return the packed pieces."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
