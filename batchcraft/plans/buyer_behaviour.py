"""What buyers do in the shopping log: items bought together, segments of
buyers, and repeat buyers predicted from their behaviour at the merchant."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.functions.codes import PURCHASE, VIEW
from batchcraft.operators import classify, clustering, metrics, ranking, sampling
from batchcraft.plans.repeat_buyers import KEY, SPLIT_FRACTION, SPLIT_SEED
from batchcraft.session import new_work_path
from batchcraft.sources.tables import read_table


def items_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each item, the ``k`` other items that most of its buyers also bought.

    Each pair of items is counted once, in one order, and turned round afterwards.
    """
    bought = (read_table(spark, data_dir, "user_log").where(F.col("action") == PURCHASE)
              .select("user_id", "item_id").distinct())
    other = bought.select("user_id", F.col("item_id").alias("other_item_id"))
    pairs = (bought.join(other, "user_id").where("item_id < other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("buyers")))
    both = pairs.select("buyers", F.explode(F.array(
        F.struct("item_id", "other_item_id"),
        F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))).alias("p"))
    return ranking.top_k_per_group(both.select("p.*", "buyers"), "item_id", "buyers", "other_item_id", k).select(
        "item_id", "rank", "other_item_id", "buyers")


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE action = 2),
     p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank,
       other_item_id, buyers
FROM p QUALIFY rank <= 10
"""


def segment_buyers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every buyer's segment (1 to ``k``) by how much they buy and view, the lightest buyers first.

    Buyers with equal counts are one weighted point, so each clustering step
    reads far fewer rows than there are buyers.
    """
    buyers = (read_table(spark, data_dir, "user_log").where(F.col("action").isin(PURCHASE, VIEW))
              .groupBy("user_id").agg(F.count_if(F.col("action") == PURCHASE).alias("purchases"),
                                      F.count_if(F.col("action") == VIEW).alias("views"))
              .where("purchases > 0"))
    points = (buyers.groupBy("purchases", "views").agg(F.count("*").alias("n"))
              .select(F.log1p("purchases").alias("x"), F.log1p("views").alias("y"), "n"))
    ordered = sorted(clustering.settle(points, k), key=lambda c: c.coords)
    if not ordered:
        return buyers.withColumn("segment", F.lit(1))
    centres = [clustering.Centre(i, c.coords) for i, c in enumerate(ordered, 1)]
    placed = buyers.withColumns({"x": F.log1p("purchases"), "y": F.log1p("views")})
    return placed.select("user_id", "purchases", "views",
                         clustering.nearest(centres)["cluster_id"].alias("segment"))


def visits_to_merchants(log: DataFrame) -> DataFrame:
    """What each user did at each merchant, one row for both.

    Two distinct counts would copy and shuffle every row several times.  So rows
    are dealt by user and merchant once, and each of these pairs keeps its few items
    and days as sets.
    """
    bought, viewed = F.count_if(F.col("action") == PURCHASE), F.count_if(F.col("action") == VIEW)
    date = F.when(F.col("month").isNotNull() & F.col("day").isNotNull(), F.struct("month", "day"))
    return log.select(*KEY, "item_id", "month", "day", "action").repartition(*KEY).groupBy(*KEY).agg(
        viewed.alias("views"), bought.alias("purchases"), (F.count("*") - viewed - bought).alias("other_actions"),
        F.size(F.collect_set("item_id")).alias("items"), F.size(F.collect_set(date)).alias("active_days"))


def repeat_buyer_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeat-buyer pair with what the user did at the merchant, and overall.

    The log is read once, into one row per user and merchant; the totals of
    users and merchants come from those rows.
    """
    path = new_work_path(spark, "visits")
    visits_to_merchants(read_table(spark, data_dir, "user_log")).write.parquet(path)
    visits = spark.read.parquet(path)
    users = visits.groupBy("user_id").agg(F.sum("purchases").alias("user_purchases"))
    merchants = visits.groupBy("merchant_id").agg(F.count_if(F.col("purchases") > 0).alias("merchant_buyers"))
    pairs = read_table(spark, data_dir, "train_pairs").select(*KEY, "age_range", "gender", "label").distinct()
    counts = ["views", "purchases", "other_actions", "items", "active_days", "user_purchases", "merchant_buyers"]
    return (pairs.join(visits, list(KEY), "left").join(users, "user_id", "left").join(merchants, "merchant_id", "left")
            .select(*KEY, "age_range", "gender", "label",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


REPEAT_BUYER_LOG_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT user_id, merchant_id, age_range, gender, label FROM train_pairs),
     v AS (SELECT user_id, merchant_id, count(*) FILTER (action = 0) AS views,
                  count(*) FILTER (action = 2) AS purchases,
                  count(*) FILTER (action NOT IN (0, 2)) AS other_actions, count(DISTINCT item_id) AS items,
                  count(DISTINCT month * 100 + day) AS active_days FROM user_log GROUP BY ALL),
     u AS (SELECT user_id, count(*) AS user_purchases FROM user_log WHERE action = 2 GROUP BY ALL),
     m AS (SELECT merchant_id, count(DISTINCT user_id) AS merchant_buyers FROM user_log WHERE action = 2 GROUP BY ALL)
SELECT p.*, coalesce(views, 0), coalesce(purchases, 0), coalesce(other_actions, 0), coalesce(items, 0),
       coalesce(active_days, 0), coalesce(user_purchases, 0), coalesce(merchant_buyers, 0)
FROM p LEFT JOIN v USING (user_id, merchant_id) LEFT JOIN u USING (user_id) LEFT JOIN m USING (merchant_id)
"""

_COUNTS = ("views", "purchases", "other_actions", "items", "active_days", "user_purchases", "merchant_buyers")
_INPUTS = (*(f"log_{c}" for c in _COUNTS), "age", "age_unknown", "male", "gender_unknown")


def _model_inputs(features: DataFrame) -> DataFrame:
    """Counts as logarithms, and unknown ages and genders as inputs of their own."""
    return features.withColumns({
        **{f"log_{c}": F.log1p(c) for c in _COUNTS},
        "age": F.coalesce("age_range", F.lit(0)).cast("double"),
        "age_unknown": (F.coalesce("age_range", F.lit(0)) == 0).cast("double"),
        "male": F.coalesce(F.col("gender") == 1, F.lit(False)).cast("double"),
        "gender_unknown": (~F.coalesce(F.col("gender").isin(0, 1), F.lit(False))).cast("double")})


def predict_repeat_buyers_from_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Chance of a repeat purchase for every held-out pair and every pair without a label.

    Logistic regression on the log features, without balancing, so that
    probabilities keep their meaning.  Below ``target`` (a new folder by
    default) lie the fitted ``model``, the ``predictions``, and the
    ``test_metrics`` of the held-out half.
    """
    target = target or new_work_path(spark, "repeat_buyers_from_log")
    repeat_buyer_log_features(spark, data_dir).write.parquet(f"{target}/features")
    pairs = _model_inputs(spark.read.parquet(f"{target}/features"))
    clean = sampling.train_test_split(sampling.clean_training(pairs), KEY, SPLIT_FRACTION, SPLIT_SEED)
    model = classify.fit_logistic(clean.where("part = 'train'"), _INPUTS, reg=0.01)
    model.write().save(f"{target}/model")

    wanted = clean.where("part = 'test'").drop("part").unionByName(pairs.where("label is null"))
    scored = classify.predict(model, wanted, _INPUTS, (*KEY, "label"))
    scored.withColumnRenamed("score", "probability").write.parquet(f"{target}/predictions")
    predictions = spark.read.parquet(f"{target}/predictions")

    tested = predictions.where("label is not null")
    areas = metrics.area_under_curves(tested, score="probability").first()
    metrics.confusion_metrics(tested).withColumns({
        name: F.lit(areas and areas[name]).cast("double") for name in ("auc_roc", "auc_pr")}
    ).write.parquet(f"{target}/test_metrics")
    return predictions.drop("prediction")


def lift_of_saved_model(spark: SparkSession, data_dir: str, model: str, groups: int = 10) -> DataFrame:
    """Held-out pairs from the likeliest repeat buyers to the least likely, in ten equal groups.

    ``model`` is where :func:`predict_repeat_buyers_from_log` saved its model;
    nothing is trained here.  ``lift`` compares a group's share of repeat buyers
    with that of all held-out pairs.
    """
    clean = sampling.clean_training(_model_inputs(repeat_buyer_log_features(spark, data_dir)))
    tested = sampling.train_test_split(clean, KEY, SPLIT_FRACTION, SPLIT_SEED).where("part = 'test'")
    scored = classify.predict(PipelineModel.load(model), tested, _INPUTS, (*KEY, "label"))
    placed = ranking.numbered(scored, [F.desc("score"), F.col("user_id"), F.col("merchant_id")])
    total, found = placed.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    # The first groups take one pair more where the number does not divide.
    size, larger = divmod(total, groups)
    nth, upto = F.col("nth"), larger * (size + 1)
    tenth = F.when(nth <= upto, F.ceil(nth / (size + 1))).otherwise(larger + F.ceil((nth - upto) / max(size, 1)))
    share = F.col("repeat_buyers") / F.col("pairs")
    return (placed.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count("*").alias("pairs"), F.sum("label").cast("long").alias("repeat_buyers"), F.avg("score").alias("mean_probability"))
        .select("tenth", "pairs", "repeat_buyers", share.alias("share"), "mean_probability",
                F.try_divide(share, F.lit(found / total if total else None).cast("double")).alias("lift")))


def repeat_buyer_lift(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Train and save the model of the log features, then load it and rank the held-out pairs with it."""
    target = target or new_work_path(spark, "repeat_buyer_lift")
    predict_repeat_buyers_from_log(spark, data_dir, target)
    return lift_of_saved_model(spark, data_dir, f"{target}/model")
