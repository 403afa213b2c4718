"""Models and clean sets that later jobs use, and places in a whole order."""

import pytest
from pyspark.sql import functions as F

from batchcraft.operators import ranking
from batchcraft.plans import buyer_behaviour, repeat_buyers


def test_loaded_model_predicts_as_before(spark, sf001, tmp_path):
    model, folder = f"file://{tmp_path}/model", f"file://{tmp_path}/data"
    clean = repeat_buyers.clean_training_set(spark, sf001, folder)
    assert clean.count() == repeat_buyers.clean_training_set(spark, sf001).count() > 0
    # The training job reads the written clean set and saves its model where it is told.
    trained = {r[:2]: r.probability for r in repeat_buyers.train_logistic_repeat_buyer(spark, folder, model).collect()}
    again = repeat_buyers.predict_with_saved(spark, model, clean, "f_merchant").collect()
    assert trained and {k: v for k, v in ((r[:2], r.score) for r in again) if k in trained} == pytest.approx(trained)


def test_lift(spark, sf001, tmp_path):
    target = f"file://{tmp_path}/study"
    rows = buyer_behaviour.repeat_buyer_lift(spark, sf001, target).orderBy("tenth").collect()
    tested = spark.read.parquet(f"{target}/predictions").where("label is not null").orderBy(F.desc("probability"), *buyer_behaviour.KEY).collect()
    whole, start = sum(r.label for r in tested) / len(tested), 0
    assert [r.tenth for r in rows] == list(range(1, 11)) and {r.pairs for r in rows} <= {len(tested) // 10, len(tested) // 10 + 1}
    for row in rows:
        group = tested[start:start + row.pairs]
        start += row.pairs
        assert row.repeat_buyers == sum(r.label for r in group)
        assert row.mean_probability == pytest.approx(sum(r.probability for r in group) / len(group))
        assert row.lift == pytest.approx(row.repeat_buyers / row.pairs / whole)
    assert start == len(tested)


def test_numbers_in_the_whole_order(spark):
    rows = ranking.numbered(spark.range(5000).select(((F.col("id") * 37) % 5000).alias("v")).repartition(7), [F.desc("v")])
    assert {(r.nth, r.v) for r in rows.collect()} == {(k + 1, 4999 - k) for k in range(5000)}
    assert ranking.numbered(spark.range(0), [F.col("id")]).count() == 0
