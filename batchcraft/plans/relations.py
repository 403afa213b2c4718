"""Relational-algebra jobs over the person relation (``relation_a``, rows of
two input files told apart by ``rel``) and the body relation (``relation_b``).

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchcraft.operators import relational as rel
from batchcraft.session import new_work_path
from batchcraft.sources.files import parse_fields
from batchcraft.sources.tables import RELATION_A, RELATION_B, read_table

RECORD = ["id", "name", "age", "weight"]


def _a(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relation_a")


def select_rows_equal(spark: SparkSession, data_dir: str, age: int = 18) -> DataFrame:
    """Person rows of both files with ``age`` equal to the given value."""
    return rel.select_equal(_a(spark, data_dir), "age", age)


SELECT_ROWS_EQUAL_SQL = "SELECT * FROM relation_a WHERE age = 18"


def select_rows_smaller(spark: SparkSession, data_dir: str, age: int = 18) -> DataFrame:
    """Person rows with ``age`` strictly below the given value."""
    return rel.select_smaller(_a(spark, data_dir), "age", age)


SELECT_ROWS_SMALLER_SQL = "SELECT * FROM relation_a WHERE age < 18"


def select_rows_bigger(spark: SparkSession, data_dir: str, age: int = 18) -> DataFrame:
    """Person rows with ``age`` strictly above the given value."""
    return rel.select_bigger(_a(spark, data_dir), "age", age)


SELECT_ROWS_BIGGER_SQL = "SELECT * FROM relation_a WHERE age > 18"


def project_distinct_names(spark: SparkSession, data_dir: str, column: str = "name") -> DataFrame:
    """Distinct values of one column over all person rows, compared exactly."""
    return rel.project_distinct(_a(spark, data_dir), column)


PROJECT_DISTINCT_NAMES_SQL = "SELECT DISTINCT name FROM relation_a"


def project_except_weight(spark: SparkSession, data_dir: str, column: str = "weight") -> DataFrame:
    """Every person row without one column, duplicates kept."""
    return rel.project_except(_a(spark, data_dir), column)


PROJECT_EXCEPT_WEIGHT_SQL = "SELECT id, name, age, rel FROM relation_a"

JOINED = ["id", "name", "age", "gender", "weight", "height"]


def natural_join_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows of file ``a1`` joined to body rows on ``id`` (inner)."""
    a1 = _a(spark, data_dir).where(F.col("rel") == "a1").drop("rel")
    return rel.natural_join(a1, read_table(spark, data_dir, "relation_b"), ["id"], JOINED)


NATURAL_JOIN_RELATIONS_SQL = """
SELECT a.id, a.name, a.age, b.gender, a.weight, b.height
FROM relation_a a JOIN relation_b b ON a.id = b.id WHERE a.rel = 'a1'
"""


def merge_relations_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id on either side, the greatest record of each side,
    NULL-padded where a side is missing."""
    a1 = _a(spark, data_dir).where(F.col("rel") == "a1").drop("rel")
    return rel.merge_by_key(a1, read_table(spark, data_dir, "relation_b"), "id", JOINED)


MERGE_RELATIONS_BY_KEY_SQL = """
WITH a AS (SELECT id, name, age, weight,
                  row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST,
                                     age DESC NULLS LAST, weight DESC NULLS LAST) AS rk
           FROM relation_a WHERE rel = 'a1'),
     b AS (SELECT id, gender, height,
                  row_number() OVER (PARTITION BY id ORDER BY gender DESC NULLS LAST,
                                     height DESC NULLS LAST) AS rk
           FROM relation_b)
SELECT coalesce(a.id, b.id) AS id, a.name, a.age, b.gender, a.weight, b.height
FROM (SELECT * FROM a WHERE rk = 1) a FULL JOIN (SELECT * FROM b WHERE rk = 1) b ON a.id = b.id
"""


def union_relation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (id, name, age, weight) record of either file."""
    return rel.project_distinct(_a(spark, data_dir), RECORD)


UNION_RELATION_FILES_SQL = "SELECT DISTINCT id, name, age, weight FROM relation_a"


def intersect_relation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records present in both files."""
    return rel.records_by_source(_a(spark, data_dir), RECORD, "rel", ["a1", "a2"])


INTERSECT_RELATION_FILES_SQL = """
SELECT id, name, age, weight FROM relation_a WHERE rel = 'a1'
INTERSECT
SELECT id, name, age, weight FROM relation_a WHERE rel = 'a2'
"""


def difference_relation_files(spark: SparkSession, data_dir: str, minuend: str = "a2",
                              subtrahend: str = "a1") -> DataFrame:
    """Distinct records of the minuend file found nowhere in the subtrahend."""
    return rel.records_by_source(_a(spark, data_dir), RECORD, "rel", [minuend], [subtrahend])


DIFFERENCE_RELATION_FILES_SQL = """
SELECT id, name, age, weight FROM relation_a WHERE rel = 'a2'
EXCEPT
SELECT id, name, age, weight FROM relation_a WHERE rel = 'a1'
"""


# Fields of the person and body lines; the body's gender is a flag in text form.
PERSON_LINE = T.StructType([RELATION_A[c] for c in RECORD])
BODY_LINE = T.StructType([RELATION_B["id"], T.StructField("gender", T.StringType()), RELATION_B["height"]])


def relation_folder_algebra(spark: SparkSession, folder: str, first: str = "Ra1.txt", second: str = "Ra2.txt",
                            bodies: str = "Rb.txt", rejected: str | None = None) -> DataFrame:
    """Union, intersection, difference and join of relations that lie in one folder of text files.

    ``first`` and ``second`` name the files with lines ``id,name,age,weight``,
    ``bodies`` the one with ``id,gender,height``; other files are left alone.  The
    column ``operation`` says what a row belongs to: each distinct record of either
    person file (``union``), of both (``intersection``) and of the second alone
    (``difference``), and every match of a line of the first with a body line
    (``join``).  Gender is 1 where the flag is 1, else 0.

    Unusable lines are written to the table ``rejected`` with their file and a reason.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select("value", F.col("_metadata.file_name").alias("file"))
    persons = parse_fields(lines.where(F.col("file").isin(first, second)), PERSON_LINE)
    measured = parse_fields(lines.where(F.col("file") == bodies), BODY_LINE)
    faults = [df.where("reason is not null").select("file", F.col("value").alias("line"), "reason") for df in (persons, measured)]
    faults[0].union(faults[1]).write.parquet(rejected or new_work_path(spark, "rejected_relation_lines"))

    persons, measured = (df.where("reason is null") for df in (persons, measured))
    # One pass over the person lines decides all three set operations.
    found = persons.groupBy(*RECORD).agg(F.bool_or(F.col("file") == first).alias("one"), F.bool_or(F.col("file") == second).alias("two"))
    operations = F.array_compact(F.array(F.lit("union"), F.when(F.expr("one and two"), "intersection"), F.when(F.expr("two and not one"), "difference")))
    sets = found.select(F.explode(operations).alias("operation"), "id", "name", "age", F.lit(None).cast("int").alias("gender"),
                        "weight", F.lit(None).cast("double").alias("height"))
    flagged = measured.select("id", (F.col("gender") == "1").cast("int").alias("gender"), "height")
    joined = rel.natural_join(persons.where(F.col("file") == first).select(*RECORD), flagged, ["id"], JOINED)
    return sets.union(joined.select(F.lit("join").alias("operation"), *JOINED))
