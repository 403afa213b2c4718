"""Jobs over the line table ``text_lines``: token counts and whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.operators import text
from batchcraft.session import new_work_path
from batchcraft.sources import sinks
from batchcraft.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all lines; written as ``word<TAB>count``
    text lines and read back from them."""
    counts = text.word_count(read_table(spark, data_dir, "text_lines"))
    path = new_work_path(spark, "word_count")
    sinks.sink_delimited(counts, path, ["word"], ["n"])
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        parts[0].alias("word"), parts[1].cast("long").alias("n"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ ' || chr(9) || chr(10) || chr(13) || chr(12)
                                              || ']+')) AS word FROM text_lines)
GROUP BY word
"""


def file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file reassembled whole from its lines."""
    return text.file_contents(read_table(spark, data_dir, "text_lines"))


FILE_CONTENTS_SQL = """
SELECT file, string_agg(value, chr(10) ORDER BY line_no) AS content, count(*) AS n_lines,
       sum(length(value)) + count(*) - 1 AS n_chars
FROM text_lines GROUP BY file
"""
