"""Sketches of texts that tell which paragraphs two versions do not share.

A text's paragraphs are hashed, and every hash is added to three cells of a
small table (an invertible Bloom lookup table).  Two such tables subtract cell
by cell, which leaves only the paragraphs that differ.  A cell that holds a
single one gives its hash away; taking it out of its other cells frees more.
The table is as large as the estimated difference needs.  If cells remain that
nothing frees, a table twice as large is tried.

All of it runs in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchcraft.llm.components import saved
from batchcraft.session import new_table_name, new_work_path
from batchcraft.sources.sinks import bucketed_table

PIECE_CHARS = 40
# A longer paragraph is cut after a word that ends in a vowel, so that cuts
# fall in the same places again after an insertion.
_PIECE = r"[^\n]{24,%d}?[aeiou] |[^\n]{1,%d}" % (PIECE_CHARS - 2, PIECE_CHARS)
_WRITTEN_WIDTH = 16
_ROUNDS = 8
_SAMPLE = 32


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs, which end at line breaks.

    Longer paragraphs count in pieces of at most ``PIECE_CHARS``, short enough that
    small texts have several.  The last 16 bits of a digest are a checksum of the
    others.  NULL and empty texts have none.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: _let(
        F.shiftleft(F.xxhash64(p), 16), lambda h: h.bitwiseOR(_checksum(h)))))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _checksum(digest: Column) -> Column:
    return F.xxhash64(F.shiftright(digest, 16)).bitwiseAND(F.lit(0xFFFF))


def _cells(digest: Column, width: Column, attempt: int) -> list[Column]:
    """A digest's three cells in a table of three times ``width`` cells."""
    return [F.pmod(F.xxhash64(digest, F.lit(3 * attempt + k)), width) * 3 + k for k in range(3)]


def _tables(digests: DataFrame, keys: list[str], attempt: int = 0) -> DataFrame:
    """``keys, width, cell`` with number and sum of the digests of side 1 (n1, x1) and 2 (n2, x2) in each cell."""
    rows = digests.select(*keys, "width", "side", "digest", F.explode(F.array(
        *_cells(F.col("digest"), F.col("width"), attempt))).alias("cell"))
    of = lambda s: (F.sum(F.when(F.col("side") == s, 1).otherwise(0)).alias(f"n{s}"),
                    F.bit_xor(F.when(F.col("side") == s, F.col("digest")).otherwise(F.lit(0).cast("long"))).alias(f"x{s}"))
    return rows.groupBy(*keys, "width", "cell").agg(*of(1), *of(2))


def _recovered(digests: DataFrame, keys: list[str], attempt: int) -> DataFrame:
    """``keys, found``: how many digests come out of the difference of both sides; NULL if cells remain.

    Keys without any difference are left out.  Cell -1 counts what was found.
    """
    number = F.lit(0).cast("long")
    open_cells = (F.col("n") != 0) | (F.col("x") != 0)
    cells = _tables(digests, keys, attempt).select(
        *keys, "width", "cell", (F.col("n1") - F.col("n2")).alias("n"), F.col("x1").bitwiseXOR(F.col("x2")).alias("x")).where(open_cells)
    single = (F.col("cell") >= 0) & (F.abs("n") == 1) & (_checksum(F.col("x")) == F.col("x").bitwiseAND(F.lit(0xFFFF)))
    entry = lambda cell, digest, n, x: F.struct(cell.alias("cell"), digest.alias("digest"), n.alias("n"), x.alias("x"))
    itself = entry(F.col("cell"), F.lit(None).cast("long"), F.col("n"), F.col("x"))
    for _ in range(_ROUNDS):
        # A cell with a single digest takes it out of all its cells; one that several cells give away counts once.
        taken = [entry(c, F.col("x"), -F.col("n"), F.col("x")) for c in _cells(F.col("x"), F.col("width"), attempt)]
        counted = entry(F.lit(-1).cast("long"), F.col("x"), F.lit(1).cast("long"), number)
        cells = (cells.select(*keys, "width", F.explode(F.when(single, F.array(itself, *taken, counted)).otherwise(F.array(itself))).alias("e"))
                 .select(*keys, "width", "e.*")
                 .groupBy(*keys, "width", "cell", "digest").agg(F.max("n").alias("n"), F.max("x").alias("x"))
                 .groupBy(*keys, "width", "cell").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x")).where(open_cells))
    return cells.groupBy(*keys).agg(F.when(F.max("cell") < 0, F.sum("n")).alias("found"))


def _written(digests: Column) -> Column:
    """A text's table as text: per cell its digests' sum (hex) and number; empty cells are left blank."""
    width = F.lit(_WRITTEN_WIDTH)

    def placed(k: int) -> Column:
        return F.transform(digests, lambda d: F.struct(F.pmod(F.xxhash64(d, F.lit(k)), width).alias("place"), d.alias("digest")))

    def cell(inside: Column) -> Column:
        total = F.aggregate(inside, F.lit(0).cast("long"), lambda x, e: x.bitwiseXOR(e["digest"]))
        return F.when(F.size(inside) > 0, F.concat(F.lower(F.hex(total)), F.lit("*"), F.size(inside).cast("string"))).otherwise("")

    return _let(F.array(*map(placed, range(3))), lambda thirds: F.array_join(F.flatten(F.transform(
        F.sequence(F.lit(0), width - 1), lambda i: F.transform(thirds, lambda third: _let(
            F.filter(third, lambda e: e["place"] == i), cell)))), "."))


def _width(a: Column, b: Column) -> Column:
    """Table width for the difference of two sorted sets, estimated from the smallest digests of their union."""
    low = lambda c: F.slice(c, 1, _SAMPLE)
    union = F.slice(F.sort_array(F.array_union(low(a), low(b))), 1, _SAMPLE)
    shared = F.size(F.array_intersect(F.array_intersect(union, low(a)), low(b)))
    return _let(shared / F.greatest(F.size(union), F.lit(1)), lambda j: F.floor(
        (1 - j) / (1 + j) * (F.size(a) + F.size(b)) * 2 / 3) + 8)


def _sided(column: str, side: int) -> Column:
    return F.transform(column, lambda d: F.struct(F.lit(side).alias("side"), d.alias("digest")))


def _differences(table: DataFrame, version: str) -> DataFrame:
    """``bucket, row, n_differing`` for rows whose ``text`` and ``version`` differ: how many digests only one of them has."""
    def digests(rows: DataFrame) -> DataFrame:
        return rows.select("bucket", "row", "width", F.explode(F.concat(_sided("text", 1), _sided(version, 2))).alias("d")).select(
            "bucket", "row", "width", "d.*")

    waiting = table.select("bucket", "row", F.col(f"{version}_width").alias("width"), "text", version)
    solved, attempt = [], 0
    while True:
        tried = saved(_recovered(digests(waiting), ["bucket", "row"], attempt), "peeled")
        solved.append(tried.where("found is not null").select("bucket", "row", F.col("found").alias("n_differing")))
        failed = tried.where("found is null").select("row")
        if failed.isEmpty():
            return reduce(DataFrame.union, solved)
        waiting = saved(waiting.join(failed, "row").withColumn("width", F.col("width") * 2), "waiting").repartition("bucket", "row")
        attempt += 1


def compare_versions(texts: DataFrame, versions: list[str], printed: list[str], bucket: str, buckets: int) -> DataFrame:
    """How alike the column ``text`` is to each of the text columns ``versions``, by their sketches.

    Returns the other columns of ``texts`` with ``fingerprint``, the sketch of
    ``text`` as a string; ``<version>_fingerprint`` for the versions named in
    ``printed``; and per version ``<version>_differing``, the paragraphs that
    only one of both has, and ``<version>_likeness``, the share of paragraphs in
    both among those in either (1 for two empty texts).  A column of ``texts``
    that has one of these names is replaced.  NULL counts as empty.  Every row is
    compared on its own, so ids may repeat or be missing.

    ``bucket`` is a column that deals the rows evenly over ``buckets`` tasks.  If
    ``texts`` is already partitioned by it in that number, texts and digests stay
    where they are.
    """
    spark = texts.sparkSession
    new = ["fingerprint", *(f"{v}_fingerprint" for v in printed), *(f"{v}_{x}" for v in versions for x in ("differing", "likeness"))]
    given = [c for c in texts.columns if c not in {"text", *versions, *new}]
    # Rows without a bucket share one, as a join would lose them.
    in_bucket = F.coalesce(F.col(bucket), F.lit(0).cast(texts.schema[bucket].dataType))
    digests = texts.select(
        F.struct(*given).alias("given"), in_bucket.alias("bucket"), F.monotonically_increasing_id().alias("row"),
        *(F.sort_array(paragraph_digests(F.col(c))).alias(c) for c in ("text", *versions)))
    sized = digests.select("*", *(_width(F.col("text"), F.col(v)).alias(f"{v}_width") for v in versions))
    table = spark.table(bucketed_table(sized, new_table_name("digests"), "bucket", buckets, new_work_path(spark, "digests")))

    # What is found out about the rows of a bucket comes to them as one map, so the table is not shuffled.
    result = table.select("bucket", "row", "given", *(F.size(c).alias(f"n_{c}") for c in ("text", *versions)),
                          *(_written(F.col(c)).alias(name) for c, name in zip(("text", *printed), new)))
    for version in versions:
        found = _differences(table, version).repartition(buckets, "bucket").groupBy("bucket").agg(
            F.map_from_entries(F.collect_list(F.struct("row", "n_differing"))).alias("found"))
        result = result.join(found, "bucket", "left").withColumn(f"{version}_differing", F.col("found")[F.col("row")]).drop("found")

    def likeness(version: str) -> Column:
        both, d = F.col("n_text") + F.col(f"n_{version}"), F.coalesce(f"{version}_differing", F.lit(0))
        return F.when(both + d == 0, 1.0).otherwise((both - d) / (both + d))

    return result.select(
        *(F.col("given")[c].alias(c) for c in given), *new[:1 + len(printed)],
        *(c for v in versions for c in (F.coalesce(f"{v}_differing", F.lit(0)).alias(f"{v}_differing"), likeness(v).alias(f"{v}_likeness"))))
