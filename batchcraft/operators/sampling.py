"""Cleaning, balancing and splitting of a labelled pair table.

Randomness comes from a seeded 64-bit hash of each row's key, never from
row order or partitioning, so every sample and split repeats exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchcraft.functions.expressions import seeded_hash, seeded_unit
from batchcraft.session import new_work_path


def clean_training(df: DataFrame, label: str = "label",
                   required: Sequence[str] = ("age_range", "gender")) -> DataFrame:
    """Rows labelled 0 or 1 with every ``required`` feature present, once each."""
    cond = F.col(label).isin(0, 1)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).distinct()


def prepare_scoring(df: DataFrame, label: str = "label", placeholder: int = 1) -> DataFrame:
    """Rows whose label is NULL (the pairs to predict), once each, with the
    label set to a placeholder.  The test is null-safe: a plain
    ``label != -1`` would drop exactly these rows."""
    return df.where(F.col(label).isNull()).distinct().withColumn(label, F.lit(placeholder))


def oversample(df: DataFrame, label: str = "label", copies: int = 17, positive: int = 1,
               copy: str = "copy") -> DataFrame:
    """Each positive row ``copies + 1`` times (copy 0..copies), others once."""
    n = F.when(F.col(label) == positive, F.lit(copies)).otherwise(F.lit(0))
    return df.withColumn(copy, F.explode(F.sequence(F.lit(0), n)))


def train_test_split(df: DataFrame, key: Sequence[str], fraction: float = 0.8, seed: int = 0,
                     part: str = "part") -> DataFrame:
    """Tag each row 'train' or 'test' from a seeded hash of its key."""
    u = seeded_unit(seed, *key)
    return df.withColumn(part, F.when(u < F.lit(fraction), "train").otherwise("test"))


def undersample(df: DataFrame, key: Sequence[str], label: str = "label", seed: int = 7,
                buckets: int = 1 << 16) -> DataFrame:
    """All rows of the smaller class plus exactly as many rows of the larger
    class, drawn without replacement (label 1 counts as smaller on a tie).

    The larger class is cut at n rows in the order of a seeded hash of the key,
    without a global sort.  ``df`` is read once and saved with its hashes.  Rows are
    counted per class and hash bucket, which tells the bucket of the n-th row, and
    only that bucket is put in order.  Then a single filter takes the sample.
    """
    path = new_work_path(df.sparkSession, "undersample")
    # The hash's upper half, from 0 on, in buckets of equal width.
    bucket = F.floor((F.shiftright("_hash", 32) + (1 << 31)) * buckets / 2**32)
    df.withColumn("_hash", seeded_hash(seed, *key)).withColumn("_bucket", bucket).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    counts = {0: {}, 1: {}}
    for value, b, n in rows.where(F.col(label).isin(0, 1)).groupBy(label, "_bucket").agg(F.count("*")).collect():
        counts[value][b] = n
    small, large = (1, 0) if sum(counts[1].values()) <= sum(counts[0].values()) else (0, 1)
    wanted, chosen = sum(counts[small].values()), F.lit(False)
    for b, n in sorted(counts[large].items()):
        if wanted <= n:
            place = F.struct("_hash", *key)
            places = rows.where((F.col(label) == large) & (F.col("_bucket") == b)).select(place.alias("place"))
            last = places.orderBy("place").limit(wanted).agg(F.max("place")).first()[0]
            if last:
                chosen = place <= F.struct(*(F.lit(v) for v in last)).cast(places.schema["place"].dataType)
            break
        wanted -= n
    return rows.where((F.col(label) == small) | ((F.col(label) == large) & chosen)).drop("_hash", "_bucket")
