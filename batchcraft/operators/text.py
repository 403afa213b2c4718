"""Token counts and whole-file reassembly over line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchcraft.functions.expressions import tokens


def word_count(df: DataFrame, col: str = "value", word: str = "word", n: str = "n") -> DataFrame:
    """Occurrences of every token of ``col`` over all rows.

    Tokens are maximal runs of characters other than space, tab, line feed,
    carriage return and form feed; case, punctuation and Unicode are kept.
    Counting is a partial-then-final hash aggregation, so a very frequent
    token is summed inside each map task before the shuffle.
    """
    words = df.select(F.explode(tokens(F.col(col))).alias(word))
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(n))


# Consecutive lines joined together in the first, parallel stage of
# file_contents; a file of n lines leaves n / LINES_PER_CHUNK pieces.
LINES_PER_CHUNK = 4096


def file_contents(lines: DataFrame, file: str = "file", line_no: str = "line_no",
                  value: str = "value", lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """One row per file: its lines in ``line_no`` order joined by line feeds,
    the line count and the content length in code points.

    The output row holds the whole file, so its text must meet in one task.
    The work before that is spread: runs of ``lines_per_chunk`` consecutive
    line numbers are joined in parallel first, so a file holding a third of
    all lines reaches its final task as a few large pieces, not millions of
    small rows to sort.
    """
    chunk = F.floor((F.col(line_no) - 1) / lines_per_chunk)
    pieces = lines.groupBy(file, chunk.alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(line_no), F.col(value)))).alias("_lines"),
        F.count(F.lit(1)).alias("_n"))
    pieces = pieces.select(file, "_chunk", "_n",
                           F.array_join(F.col("_lines").getField(value), "\n").alias("_text"))
    grouped = pieces.groupBy(file).agg(
        F.sort_array(F.collect_list(F.struct("_chunk", "_text"))).alias("_pieces"),
        F.sum("_n").alias("n_lines"))
    content = F.array_join(F.col("_pieces").getField("_text"), "\n")
    return grouped.select(file, content.alias("content"), "n_lines").select(
        file, "content", "n_lines", F.char_length("content").cast("long").alias("n_chars"))
