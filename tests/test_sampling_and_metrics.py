import pytest

from batchcraft.operators import sampling

PAIRS = "user_id long, age_range int, gender int, merchant_id long, label int"


def pairs(spark, n=3000):
    rows = [(i, i % 9, i % 3, i % 97, 1 if i % 10 == 0 else 0) for i in range(n)]
    rows += [(0, 1, 1, 1, None), (1, 1, 1, 1, -1), (2, None, 1, 2, 1), (3, 1, 1, 3, None)]
    return spark.createDataFrame(rows + rows[:5], PAIRS)


def test_clean_and_scoring_sets(spark):
    df = pairs(spark)
    clean = sampling.clean_training(df)
    assert clean.count() == 3000
    scoring = sampling.prepare_scoring(df).collect()
    assert sorted(r.user_id for r in scoring) == [0, 3] and {r.label for r in scoring} == {1}


def test_oversample_and_exact_undersample(spark):
    clean = sampling.clean_training(pairs(spark))
    over = sampling.oversample(clean)
    assert over.where("label = 1").count() == 300 * 18
    assert over.where("label = 0").count() == 2700
    key = ["user_id", "merchant_id"]
    under = sampling.undersample(clean, key, seed=7, buckets=16)
    counts = {r.label: r["count"] for r in under.groupBy("label").count().collect()}
    assert counts == {0: 300, 1: 300}
    # The hash decides, whatever the number of buckets.
    again = sampling.undersample(clean.repartition(5), key, seed=7, buckets=1000)
    assert sorted(map(tuple, under.collect())) == sorted(map(tuple, again.collect()))


def test_undersampling_without_one_class(spark):
    clean = sampling.clean_training(pairs(spark))
    for rows in (clean.where("label = 1"), clean.where("label = 0"), clean.limit(0)):
        assert sampling.undersample(rows, ["user_id", "merchant_id"]).count() == 0


def test_split_is_repeatable(spark):
    clean = sampling.clean_training(pairs(spark))
    a = sampling.train_test_split(clean, ["user_id", "merchant_id"])
    b = sampling.train_test_split(clean.repartition(3), ["user_id", "merchant_id"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("part = 'train'").count() / a.count()
    assert abs(share - 0.8) < 0.03
