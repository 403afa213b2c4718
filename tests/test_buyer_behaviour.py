"""Buyer segments and predictions against their defining properties, and log
folders against line numbers counted in plain Python."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from batchcraft.plans import buyer_behaviour
from batchcraft.plans.repeat_buyers import train_test_split

GOOD = "100,200,3,4,5,11,11,2,3,1,Kue"


def test_segments_are_settled_and_ordered(spark, sf001):
    rows = buyer_behaviour.segment_buyers(spark, sf001).collect()
    points = np.array([(math.log1p(r.purchases), math.log1p(r.views)) for r in rows])
    segment = np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4} and len({r.user_id for r in rows}) == len(rows)
    means = np.array([points[segment == s].mean(axis=0) for s in (1, 2, 3, 4)])
    assert list(means[:, 0]) == sorted(means[:, 0])
    nearest = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != segment).mean() <= 0.001


def test_predictions_cover_held_out_and_unlabelled_pairs(spark, sf001, tmp_path):
    target = str(tmp_path / "study")
    got = {(r.user_id, r.merchant_id): r for r in
           buyer_behaviour.predict_repeat_buyers_from_log(spark, sf001, target).collect()}
    pairs = spark.read.parquet(f"{sf001}/train_pairs.parquet").distinct().collect()
    unlabelled = {(r.user_id, r.merchant_id) for r in pairs if r.label is None}
    test = {(r.user_id, r.merchant_id) for r in train_test_split(spark, sf001).where("part = 'test'").collect()}
    assert set(got) == unlabelled | test
    assert all(0 <= r.probability <= 1 for r in got.values())
    report = spark.read.parquet(f"{target}/test_metrics").first()
    assert report.rows == len(test) and 0 <= report.auc_roc <= 1
    assert PipelineModel.load(f"{target}/model").stages


def test_visits_shuffle_each_log_row_once(spark):
    log = spark.createDataFrame(
        [(1, 7, 5, 11, 11, 2), (1, 7, 5, 11, 11, 0), (1, 7, 6, 11, None, 3), (1, 7, None, None, 11, 0), (1, 8, 5, 1, 2, 0),
         (None, 7, 5, 1, 2, 2), (None, 7, 5, 1, 3, 2)],
        "user_id long, merchant_id long, item_id long, month int, day int, action int")
    visits = buyer_behaviour.visits_to_merchants(log)
    assert {tuple(r) for r in visits.collect()} == {(1, 7, 2, 1, 1, 2, 1), (1, 8, 1, 0, 0, 1, 1), (None, 7, 0, 2, 0, 1, 2)}
    plan = visits._jdf.queryExecution().sparkPlan().toString() + visits._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and visits._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
