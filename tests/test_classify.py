from pyspark.sql import functions as F
from batchcraft.plans import repeat_buyers


def planted(spark, n=4000):
    # Class 1 when age band is high: a signal every model family can find.
    df = spark.range(n).select(
        (F.col("id") % 9).cast("int").alias("age_range"), (F.col("id") % 3).cast("int").alias("gender"),
        (F.col("id") % 50 + 1).alias("merchant_id"), F.col("id").alias("user_id"))
    return df.withColumn("label", (F.col("age_range") >= 6).cast("int"))


def test_every_unlabelled_pair_is_scored_once(spark, sf0001):
    got = repeat_buyers.score_unlabelled_pairs(spark, sf0001).collect()
    pairs = spark.read.parquet(f"{sf0001}/train_pairs.parquet").where("label is null")
    want = {(r.user_id, r.merchant_id) for r in pairs.collect()}
    assert {(r.user_id, r.merchant_id) for r in got} == want and len(got) == len(want)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in got)


def test_boosted_trees_score_the_test_half(spark, sf0001):
    got = repeat_buyers.train_gbt_repeat_buyer(spark, sf0001).collect()
    half = repeat_buyers.train_test_split(spark, sf0001).where("part = 'test'").collect()
    assert sorted((r.user_id, r.merchant_id, r.label) for r in got) == sorted(
        (r.user_id, r.merchant_id, r.label) for r in half)
