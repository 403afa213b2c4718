"""The repeat-buyer study over ``train_pairs``: cleaning, profiling,
balancing, splitting, feature vectors, four classifier families, metrics,
and scoring of the pairs whose label is unknown.

The clean set is the pairs labelled 0 or 1 with age band and gender present,
once per (user_id, merchant_id).  The split is a seeded hash of the pair, so
it repeats exactly; positives of the training half are repeated 18 times;
the test half is never balanced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchcraft.operators import classify, metrics, sampling
from batchcraft.session import new_work_path
from batchcraft.sources.tables import read_table, table_path

KEY = ("user_id", "merchant_id")
CLEAN_COLUMNS = ["user_id", "age_range", "gender", "merchant_id", "label"]
SPLIT_FRACTION, SPLIT_SEED = 0.8, 0
POSITIVE_COPIES = 17
UNDERSAMPLE_SEED = 7


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_pairs")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.clean_training(_pairs(spark, data_dir)).select(*CLEAN_COLUMNS)


CLEAN_SQL = """
SELECT DISTINCT user_id, age_range, gender, merchant_id, label FROM train_pairs
WHERE label IN (0, 1) AND age_range IS NOT NULL AND gender IS NOT NULL
"""


def clean_training_set(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The clean set, written as ``train_pairs`` of the data folder ``target`` and read back.

    The training jobs take that folder like any other: cleaning it again changes nothing.
    """
    target = target or new_work_path(spark, "clean_training_set")
    _clean(spark, data_dir).write.parquet(table_path(target, "train_pairs"))
    return read_table(spark, target, "train_pairs").select(*CLEAN_COLUMNS)


CLEAN_TRAINING_SET_SQL = CLEAN_SQL


def prepare_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose label is unknown, once each, with placeholder label 1."""
    return sampling.prepare_scoring(_pairs(spark, data_dir)).select(*CLEAN_COLUMNS)


PREPARE_SCORING_SET_SQL = """
SELECT DISTINCT user_id, age_range, gender, merchant_id, 1 AS label FROM train_pairs
WHERE label IS NULL
"""


def profile_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, majority baseline and distinct feature values, one row."""
    pairs = _pairs(spark, data_dir).distinct()
    lab = F.col("label")
    prof = pairs.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(lab == 1).alias("positives"),
        F.count_if(lab == 0).alias("negatives"), F.count_if(lab == -1).alias("out_of_scope"),
        F.count_if(lab.isNull()).alias("to_predict"),
        F.count_distinct("age_range").alias("distinct_age"),
        F.count_distinct("gender").alias("distinct_gender"),
        F.count_distinct("merchant_id").alias("distinct_merchant"),
        F.count_distinct("user_id").alias("distinct_user"))
    base = F.try_divide(F.greatest("positives", "negatives").cast("double"),
                        (F.col("positives") + F.col("negatives")).cast("double"))
    return prof.select("pairs", "positives", "negatives", "out_of_scope", "to_predict",
                       base.alias("baseline_accuracy"), "distinct_age", "distinct_gender",
                       "distinct_merchant", "distinct_user")


PROFILE_TRAINING_LABELS_SQL = """
WITH p AS (SELECT DISTINCT * FROM train_pairs)
SELECT count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = -1) AS out_of_scope,
       count(*) FILTER (WHERE label IS NULL) AS to_predict,
       greatest(count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0))::DOUBLE
         / nullif(count(*) FILTER (WHERE label IN (0, 1)), 0) AS baseline_accuracy,
       count(DISTINCT age_range) AS distinct_age, count(DISTINCT gender) AS distinct_gender,
       count(DISTINCT merchant_id) AS distinct_merchant, count(DISTINCT user_id) AS distinct_user
FROM p
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three raw feature vectors of every clean pair."""
    return classify.assemble_features(_clean(spark, data_dir)).select(
        "user_id", "merchant_id", "label", *classify.FEATURE_SETS)


ASSEMBLE_FEATURES_SQL = "WITH c AS (" + CLEAN_SQL + """)
SELECT user_id, merchant_id, label, [age_range::DOUBLE, gender::DOUBLE] AS f_basic,
       [age_range::DOUBLE, gender::DOUBLE, merchant_id::DOUBLE] AS f_merchant,
       [age_range::DOUBLE, gender::DOUBLE, merchant_id::DOUBLE, user_id::DOUBLE] AS f_full
FROM c
"""


def oversample_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean set with every positive pair 18 times (copy 0..17)."""
    return sampling.oversample(_clean(spark, data_dir), copies=POSITIVE_COPIES)


OVERSAMPLE_POSITIVES_SQL = "WITH c AS (" + CLEAN_SQL + """)
SELECT c.*, g.copy::INTEGER AS copy FROM c,
       LATERAL (SELECT unnest(range(0, CASE WHEN label = 1 THEN 18 ELSE 1 END)) AS copy) g
"""


def undersample_majority(spark: SparkSession, data_dir: str, seed: int = UNDERSAMPLE_SEED) -> DataFrame:
    """All pairs of the smaller class plus as many seeded picks of the larger."""
    return sampling.undersample(_clean(spark, data_dir), KEY, seed=seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean pair tagged 'train' or 'test' (about 80/20, seeded)."""
    return sampling.train_test_split(_clean(spark, data_dir), KEY, SPLIT_FRACTION, SPLIT_SEED).select(
        "user_id", "merchant_id", "label", "part")


def majority_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of predicting the majority class for every clean pair."""
    return metrics.majority_baseline(_clean(spark, data_dir)).select(
        "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


MAJORITY_BASELINE_METRICS_SQL = "WITH c AS (" + CLEAN_SQL + """),
m AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0)
                  THEN 1 ELSE 0 END AS pred FROM c),
k AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn FROM c, m),
r AS (SELECT *, (tp + tn)::DOUBLE / nullif(rows, 0) AS accuracy,
             tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(tp + fn, 0) AS recall
      FROM k)
SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r
"""


def score_curve_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, false-positive rate and F1 at every age-band threshold."""
    curve = metrics.threshold_curve(_clean(spark, data_dir), score="age_range")
    return curve.select(F.col("threshold").cast("int").alias("threshold"), "tp", "fp",
                        "precision", "recall", "fpr", "f1")


_AGE_CURVE_CTES = "WITH c AS (" + CLEAN_SQL + """),
t AS (SELECT DISTINCT age_range AS threshold FROM c),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM c),
k AS (SELECT t.threshold, count(*) FILTER (WHERE c.label = 1) AS tp,
             count(*) FILTER (WHERE c.label = 0) AS fp
      FROM t JOIN c ON c.age_range >= t.threshold GROUP BY t.threshold),
r AS (SELECT k.threshold, k.tp, k.fp, k.tp::DOUBLE / nullif(k.tp + k.fp, 0) AS precision,
             k.tp::DOUBLE / nullif(tot.P, 0) AS recall, k.fp::DOUBLE / nullif(tot.N, 0) AS fpr
      FROM k, tot),
s AS (SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r)
"""

SCORE_CURVE_BY_AGE_SQL = _AGE_CURVE_CTES + "SELECT * FROM s"


def roc_pr_areas_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the age-band score."""
    return metrics.area_under_curves(_clean(spark, data_dir), score="age_range")


ROC_PR_AREAS_BY_AGE_SQL = _AGE_CURVE_CTES + """,
o AS (SELECT *, coalesce(lag(fpr) OVER w, 0) AS pf, coalesce(lag(recall) OVER w, 0) AS pr,
             coalesce(lag(precision) OVER w, precision) AS pp
      FROM s WINDOW w AS (ORDER BY threshold DESC))
SELECT CASE WHEN min(P) > 0 AND min(N) > 0 THEN sum((fpr - pf) * (recall + pr) / 2) END AS auc_roc,
       CASE WHEN min(P) > 0 AND min(N) > 0 THEN sum((recall - pr) * (precision + pp) / 2) END AS auc_pr
FROM o, tot
"""


# ---------------------------------------------------------------- training

def _split_halves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(balanced training half, test half) of the clean set.  The split is a
    seeded hash of each pair, so either half can be recomputed exactly."""
    parts = sampling.train_test_split(_clean(spark, data_dir), KEY, SPLIT_FRACTION, SPLIT_SEED)
    train = sampling.oversample(parts.where(F.col("part") == "train"), copies=POSITIVE_COPIES)
    return train, parts.where(F.col("part") == "test")


def _save(spark: SparkSession, model, job: str, target: str | None = None) -> str:
    path = target or new_work_path(spark, job)
    model.write().save(path)
    return path


def predict_with_saved(spark: SparkSession, model: str, pairs: DataFrame, features: str) -> DataFrame:
    """``user_id, merchant_id, label, score, prediction`` by the model that a training job saved at ``model``."""
    return classify.predict(PipelineModel.load(model), pairs, classify.FEATURE_SETS[features])


def _train_and_predict(spark: SparkSession, data_dir: str, trainer, features: str, job: str,
                       score_name: str, target: str | None) -> DataFrame:
    train, test = _split_halves(spark, data_dir)
    path = _save(spark, trainer(train, classify.FEATURE_SETS[features]), job, target)
    scored = predict_with_saved(spark, path, test, features)
    return scored.select("user_id", "merchant_id", "label", F.col("score").alias(score_name),
                         "prediction")


def train_logistic_repeat_buyer(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Logistic regression on [age_range, gender, merchant_id]: test-half
    probabilities and predictions; the fitted model is saved at ``target``."""
    return _train_and_predict(spark, data_dir, classify.fit_logistic, "f_merchant",
                              "logistic_model", "probability", target)


def train_linear_svm_repeat_buyer(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Linear SVM on [age_range, gender, merchant_id]: test-half margins and
    predictions; the fitted model is saved at ``target``."""
    return _train_and_predict(spark, data_dir, classify.fit_linear_svm, "f_merchant",
                              "linear_svm_model", "margin", target)


def train_gbt_repeat_buyer(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Gradient-boosted trees on all four raw features: test-half
    probabilities and predictions; the fitted model is saved at ``target``."""
    return _train_and_predict(spark, data_dir, classify.fit_gbt, "f_full", "gbt_model",
                              "probability", target)


NAIVE_BAYES = T.StructType([
    T.StructField("label", T.IntegerType()), T.StructField("log_prior", T.DoubleType()),
    T.StructField("theta_age", T.DoubleType()), T.StructField("theta_gender", T.DoubleType())])


def train_naive_bayes_repeat_buyer(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on [age_range, gender] over the whole clean
    set (smoothing 1).  The model is fitted and saved at ``target``; its
    parameters are returned in closed form from one aggregation."""
    clean = _clean(spark, data_dir)
    _save(spark, classify.fit_naive_bayes(clean, classify.FEATURE_SETS["f_basic"]), "naive_bayes_model", target)
    sums = clean.groupBy("label").agg(F.count(F.lit(1)).alias("nc"),
                                      F.sum("age_range").alias("sa"), F.sum("gender").alias("sg"))
    n = clean.agg(F.count(F.lit(1))).scalar()
    return sums.select(
        "label",
        (F.log(F.col("nc") + 1) - F.log(n + F.lit(2))).alias("log_prior"),
        (F.log(F.col("sa") + 1) - F.log(F.col("sa") + F.col("sg") + 2)).alias("theta_age"),
        (F.log(F.col("sg") + 1) - F.log(F.col("sa") + F.col("sg") + 2)).alias("theta_gender"))


TRAIN_NAIVE_BAYES_REPEAT_BUYER_SQL = "WITH c AS (" + CLEAN_SQL + """),
s AS (SELECT label, count(*) AS nc, sum(age_range) AS sa, sum(gender) AS sg FROM c GROUP BY label)
SELECT label, ln(nc + 1) - ln((SELECT count(*) FROM c) + 2) AS log_prior,
       ln(sa + 1) - ln(sa + sg + 2) AS theta_age, ln(sg + 1) - ln(sa + sg + 2) AS theta_gender
FROM s
"""


def evaluate_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and both curve areas
    of the logistic model on the test half."""
    path = new_work_path(spark, "logistic_scores")
    train_logistic_repeat_buyer(spark, data_dir).write.parquet(path)
    scored = spark.read.parquet(path)
    conf = metrics.confusion_metrics(scored)
    areas = metrics.area_under_curves(scored, score="probability").first()
    return conf.select(
        "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1",
        F.lit(areas["auc_roc"]).cast("double").alias("auc_roc"),
        F.lit(areas["auc_pr"]).cast("double").alias("auc_pr"))


def score_unlabelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees trained on the whole oversampled clean set score
    every pair with an unknown label (NULL features read as 0); the
    predictions are written as a table and read back."""
    features = classify.FEATURE_SETS["f_merchant"]
    train = sampling.oversample(_clean(spark, data_dir), copies=POSITIVE_COPIES)
    model = classify.fit_gbt(train, features)
    _save(spark, model, "scoring_gbt_model")
    todo = sampling.prepare_scoring(_pairs(spark, data_dir)).select(
        "user_id", "merchant_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                    for c in ("age_range", "gender")])
    scored = classify.predict(model, todo, features, keep=("user_id", "merchant_id"))
    path = new_work_path(spark, "repeat_buyer_predictions")
    scored.select("user_id", "merchant_id", F.col("score").alias("probability"), "prediction") \
        .write.parquet(path)
    return spark.read.parquet(path)


MODELS = {
    "logistic": classify.fit_logistic,
    "linear_svm": classify.fit_linear_svm,
    "naive_bayes": classify.fit_naive_bayes,
    "gbt": classify.fit_gbt,
}
SAMPLERS = ("none", "oversample", "undersample")
FIT_PARALLELISM = 8


def compare_repeat_buyer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model family, feature set and balancing method trained on one
    split and scored on its test half, next to the majority-class yardstick;
    all predictions are scored together in one metrics pass, one row per
    combination."""
    parts = sampling.train_test_split(_clean(spark, data_dir), KEY, SPLIT_FRACTION, SPLIT_SEED)
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = parts.where(F.col("part") == "train"), parts.where(F.col("part") == "test")
    balanced = {
        "none": train,
        "oversample": sampling.oversample(train, copies=POSITIVE_COPIES),
        "undersample": sampling.undersample(train.drop("part"), KEY, seed=UNDERSAMPLE_SEED),
    }
    data = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in balanced.items()}
    combos = [(sampler, model_name, fset) for sampler in SAMPLERS for model_name in MODELS
              for fset in classify.FEATURE_SETS]

    def run(combo):
        sampler, model_name, fset = combo
        cols = classify.FEATURE_SETS[fset]
        model = MODELS[model_name](data[sampler], cols)
        return classify.predict(model, test, cols).select(
            F.lit(model_name).alias("model"), F.lit(fset).alias("features"),
            F.lit(sampler).alias("sampler"), "label", "score", "prediction")

    # Independent fits run as concurrent Spark jobs that share the executors,
    # as a parallel cross-validation would.
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        scored = list(pool.map(run, combos))
    # The yardstick: predict the training half's majority class for every pair.
    counts = train.agg(F.count_if(F.col("label") == 1).alias("p"),
                       F.count_if(F.col("label") == 0).alias("n")).first()
    majority = 1 if counts["p"] > counts["n"] else 0
    scored.append(test.select(F.lit("majority").alias("model"), F.lit("none").alias("features"),
                              F.lit("none").alias("sampler"), "label",
                              F.lit(float(majority)).alias("score"),
                              F.lit(majority).alias("prediction")))
    everything = scored[0]
    for s in scored[1:]:
        everything = everything.unionByName(s)
    path = new_work_path(spark, "model_comparison_scores")
    everything.write.parquet(path)
    for cached in [parts, *data.values()]:
        cached.unpersist()
    all_scores = spark.read.parquet(path)
    by = ["model", "features", "sampler"]
    conf = metrics.confusion_metrics(all_scores, by=by)
    areas = metrics.area_under_curves(all_scores, score="score", by=by)
    return conf.join(areas, by).select(
        *by, "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1",
        "auc_roc", "auc_pr")


def repeat_buyer_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant over the clean set: labelled pairs, repeat buyers among
    them and their share, to see which shops keep their buyers."""
    return _clean(spark, data_dir).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).alias("repeat_buyers")
    ).withColumn("rate", F.col("repeat_buyers") / F.col("pairs"))


REPEAT_BUYER_RATE_BY_MERCHANT_SQL = "WITH c AS (" + CLEAN_SQL + """)
SELECT merchant_id, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS repeat_buyers,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS rate
FROM c GROUP BY merchant_id
"""


def top_merchants_by_repeat_buyers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the most repeat buyers among the labelled pairs, best first."""
    counted = (read_table(spark, data_dir, "train_pairs").where("label = 1").groupBy("merchant_id")
               .agg(F.count_distinct("user_id").alias("repeat_buyers")))
    best = counted.orderBy(F.desc("repeat_buyers"), "merchant_id").limit(k)
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("repeat_buyers"), "merchant_id")
    return best.select(F.row_number().over(order).alias("rank"), "merchant_id", "repeat_buyers")


TOP_MERCHANTS_BY_REPEAT_BUYERS_SQL = """
WITH c AS (SELECT merchant_id, count(DISTINCT user_id) AS repeat_buyers FROM train_pairs WHERE label = 1 GROUP BY merchant_id)
SELECT row_number() OVER (ORDER BY repeat_buyers DESC, merchant_id) AS rank, merchant_id, repeat_buyers
FROM c ORDER BY rank LIMIT 10
"""
