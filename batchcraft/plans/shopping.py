"""Shopping-log reports: distinct buyers and their shares by gender, age band
and province, best sellers per province, top brands, and activity per day.

Every job reads ``user_log`` of a data folder with its declared schema, so
only the columns a report uses are scanned and the action filter is pushed
into the Parquet reader.  Province values are compared exactly as stored,
NULL being a group of its own.  Each ``*_SQL`` constant states the same
result in plain SQL over a view named ``user_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchcraft.functions.codes import PURCHASE, VIEW
from batchcraft.operators import aggregate as agg
from batchcraft.operators import ranking
from batchcraft.session import new_work_path
from batchcraft.sources import sinks
from batchcraft.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.filter_action(_log(spark, data_dir), PURCHASE)


# ---------------------------------------------------------------- buyers

def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users with at least one purchase row."""
    return agg.distinct_count(_purchases(spark, data_dir), "user_id", "buyers")


DISTINCT_BUYERS_SQL = """
SELECT count(DISTINCT user_id) AS buyers FROM user_log WHERE action = 2
"""


def distinct_buyers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per gender code as the purchase rows report it; a user
    shown with several genders counts under each."""
    return agg.distinct_count_by(_purchases(spark, data_dir), "gender", "user_id", "buyers")


DISTINCT_BUYERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT user_id) AS buyers FROM user_log WHERE action = 2 GROUP BY gender
"""


def buyer_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all buyers per raw gender code; shares can sum past 1.

    Groups and total come from one scan.
    """
    counted = _purchases(spark, data_dir).groupingSets([["gender"], []], "gender").agg(
        F.count_distinct("user_id").alias("buyers"), F.grouping_id().alias("_all"))
    total = F.max(F.when(F.col("_all") == 1, F.col("buyers"))).over(Window.partitionBy(F.lit(0)))
    return agg.with_share_of_total(counted, total, "buyers", "total_buyers").where("_all = 0").drop("_all")


BUYER_SHARE_BY_GENDER_SQL = """
WITH g AS (SELECT gender, count(DISTINCT user_id) AS buyers FROM user_log WHERE action = 2
           GROUP BY gender),
     t AS (SELECT count(DISTINCT user_id) AS total_buyers FROM user_log WHERE action = 2)
SELECT gender, buyers, total_buyers, buyers::DOUBLE / total_buyers AS share FROM g, t
"""


def resolve_user_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gender per user: the value on most of the user's rows (all actions,
    repeats counted, NULL ignored, ties to the lowest), NULL if none."""
    return agg.resolve_attribute(_log(spark, data_dir), "user_id", "gender")


RESOLVE_USER_GENDER_SQL = """
WITH c AS (SELECT user_id, gender, count(*) AS n FROM user_log GROUP BY user_id, gender),
     r AS (SELECT user_id, gender,
                  row_number() OVER (PARTITION BY user_id
                                     ORDER BY (gender IS NULL), n DESC, gender) AS rk FROM c)
SELECT user_id, gender FROM r WHERE rk = 1
"""


def buyer_share_by_resolved_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers per settled gender; shares sum to one.

    One scan: rows are counted per (user, gender) together with a purchase
    flag, the gender is settled per user while the flag is carried along, and
    only buyers are then counted per gender.  No join and no second scan.
    """
    log = _log(spark, data_dir)
    counted = log.groupBy("user_id", "gender").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("action") == PURCHASE).cast("int")).alias("_buys"))
    best = F.min(F.struct(F.col("gender").isNull().alias("_null"),
                          (-F.col("_n")).alias("_neg_n"), F.col("gender").alias("_v")))
    users = counted.groupBy("user_id").agg(best.alias("_best"), F.max("_buys").alias("_buys"))
    buyers = users.where(F.col("_buys") == 1).select(F.col("_best._v").alias("gender"))
    by_gender = buyers.groupBy("gender").agg(F.count(F.lit(1)).alias("buyers"))
    # Every buyer has exactly one settled gender, so the total is the sum over
    # the handful of gender groups; no second scan of the log is needed.
    total = F.sum("buyers").over(Window.partitionBy())
    return agg.with_share_of_total(by_gender, total, "buyers", "total_buyers")


BUYER_SHARE_BY_RESOLVED_GENDER_SQL = """
WITH c AS (SELECT user_id, gender, count(*) AS n FROM user_log GROUP BY user_id, gender),
     r AS (SELECT user_id, gender,
                  row_number() OVER (PARTITION BY user_id
                                     ORDER BY (gender IS NULL), n DESC, gender) AS rk FROM c),
     b AS (SELECT DISTINCT user_id FROM user_log WHERE action = 2),
     g AS (SELECT r.gender, count(*) AS buyers FROM r JOIN b USING (user_id) WHERE rk = 1
           GROUP BY r.gender),
     t AS (SELECT count(*) AS total_buyers FROM b)
SELECT gender, buyers, total_buyers, buyers::DOUBLE / total_buyers AS share FROM g, t
"""


def distinct_buyers_by_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per age band code (0 and NULL are separate groups)."""
    return agg.distinct_count_by(_purchases(spark, data_dir), "age_range", "user_id", "buyers")


DISTINCT_BUYERS_BY_AGE_RANGE_SQL = """
SELECT age_range, count(DISTINCT user_id) AS buyers FROM user_log WHERE action = 2
GROUP BY age_range
"""


def distinct_buyers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per province, exactly as stored."""
    return agg.distinct_count_by(_purchases(spark, data_dir), "province", "user_id", "buyers")


DISTINCT_BUYERS_BY_PROVINCE_SQL = """
SELECT province, count(DISTINCT user_id) AS buyers FROM user_log WHERE action = 2
GROUP BY province
"""


def buyers_by_gender_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross table of distinct buyers per (gender, age band)."""
    return agg.distinct_count_by(_purchases(spark, data_dir), ["gender", "age_range"],
                                 "user_id", "buyers")


BUYERS_BY_GENDER_AND_AGE_SQL = """
SELECT gender, age_range, count(DISTINCT user_id) AS buyers FROM user_log WHERE action = 2
GROUP BY gender, age_range
"""


def approx_distinct_buyers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per province from HLL sketches built per
    (province, date) and merged, the grain at which they can be refreshed."""
    return agg.approx_distinct_by(_purchases(spark, data_dir), "province", "user_id",
                                  "buyers_est", pre_keys=("month", "day"))


def approx_viewers_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers of every brand from HLL sketches."""
    views = agg.filter_action(_log(spark, data_dir), VIEW).where(F.col("brand_id").isNotNull())
    return agg.approx_distinct_by(views, "brand_id", "user_id", "viewers_est")


# ---------------------------------------------------------------- best sellers

RANKED_ITEMS = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("n", T.LongType()),
])


def _top_per_province(rows: DataFrame, item: str, k: int = 10) -> DataFrame:
    counts = agg.group_count(rows, ["province", item])
    return ranking.top_k_per_group(counts, "province", "n", item, k).select(
        "province", "rank", item, "n")


def _written_ranking(spark: SparkSession, ranked: DataFrame, job: str) -> DataFrame:
    path = new_work_path(spark, job)
    sinks.sink_ranked(ranked, "province", path)
    return sinks.read_ranked(spark, path, RANKED_ITEMS)


def top_items_by_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the ten items with the most rows of any action; written
    as one file per province, best item first, and read back."""
    ranked = _top_per_province(_log(spark, data_dir), "item_id")
    return _written_ranking(spark, ranked, "top_items_by_attention")


TOP_ITEMS_BY_ATTENTION_SQL = """
WITH c AS (SELECT province, item_id, count(*) AS n FROM user_log GROUP BY province, item_id),
     r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province
                                                    ORDER BY n DESC, item_id) AS INTEGER) AS rank,
                  item_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def top_items_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the ten items with the most purchase rows; written as one
    file per province, best item first, and read back."""
    ranked = _top_per_province(_purchases(spark, data_dir), "item_id")
    return _written_ranking(spark, ranked, "top_items_by_sales")


TOP_ITEMS_BY_SALES_SQL = """
WITH c AS (SELECT province, item_id, count(*) AS n FROM user_log WHERE action = 2
           GROUP BY province, item_id),
     r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province
                                                    ORDER BY n DESC, item_id) AS INTEGER) AS rank,
                  item_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def top_categories_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the ten categories with the most purchase rows."""
    return _top_per_province(_purchases(spark, data_dir), "cat_id")


TOP_CATEGORIES_BY_SALES_SQL = """
WITH c AS (SELECT province, cat_id, count(*) AS n FROM user_log WHERE action = 2
           GROUP BY province, cat_id),
     r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province
                                                    ORDER BY n DESC, cat_id) AS INTEGER) AS rank,
                  cat_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def ranked_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per province with its ordered list of (rank, item_id, n)."""
    ranked = _top_per_province(_purchases(spark, data_dir), "item_id")
    return ranking.ranked_lists(ranked, "province", ["item_id", "n"])


def top_items_on_day(spark: SparkSession, data_dir: str, month: int = 11, day: int = 11) -> DataFrame:
    """Per province, the ten best-selling items on one date (default 11 November)."""
    rows = _purchases(spark, data_dir).where((F.col("month") == month) & (F.col("day") == day))
    return _top_per_province(rows, "item_id")


TOP_ITEMS_ON_DAY_SQL = """
WITH c AS (SELECT province, item_id, count(*) AS n FROM user_log
           WHERE action = 2 AND month = 11 AND day = 11 GROUP BY province, item_id),
     r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province
                                                    ORDER BY n DESC, item_id) AS INTEGER) AS rank,
                  item_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def top_brands_by_views(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten brands with the most view rows (NULL brands ignored)."""
    views = agg.filter_action(_log(spark, data_dir), VIEW).where(F.col("brand_id").isNotNull())
    counts = agg.group_count(views, "brand_id")
    return ranking.top_k(counts, "n", "brand_id", k).select("rank", "brand_id", "n")


TOP_BRANDS_BY_VIEWS_SQL = """
WITH c AS (SELECT brand_id, count(*) AS n FROM user_log
           WHERE action = 0 AND brand_id IS NOT NULL GROUP BY brand_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, brand_id) AS INTEGER) AS rank,
                  brand_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def top_brands_by_viewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten brands viewed by the most distinct users."""
    views = agg.filter_action(_log(spark, data_dir), VIEW).where(F.col("brand_id").isNotNull())
    counts = agg.distinct_count_by(views, "brand_id", "user_id", "viewers")
    return ranking.top_k(counts, "viewers", "brand_id", k).select("rank", "brand_id", "viewers")


TOP_BRANDS_BY_VIEWERS_SQL = """
WITH c AS (SELECT brand_id, count(DISTINCT user_id) AS viewers FROM user_log
           WHERE action = 0 AND brand_id IS NOT NULL GROUP BY brand_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY viewers DESC, brand_id) AS INTEGER) AS rank,
                  brand_id, viewers FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def sales_by_province_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full purchase counts per (province, item): the table rankings are cut from."""
    return agg.group_count(_purchases(spark, data_dir), ["province", "item_id"])


SALES_BY_PROVINCE_ITEM_SQL = """
SELECT province, item_id, count(*) AS n FROM user_log WHERE action = 2 GROUP BY province, item_id
"""


def approx_top_items_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate best sellers per province from frequent-items summaries
    built per (province, date) and combined."""
    return ranking.approx_top_k_per_group(
        _purchases(spark, data_dir), "province", "item_id", k=10, max_tracked=4096,
        pre_keys=("month", "day")).select("province", "rank", "item_id", "n_est")


# ---------------------------------------------------------------- activity

def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per (month, day, action), NULL dates included."""
    return _log(spark, data_dir).groupBy("month", "day", "action").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))


DAILY_ACTION_COUNTS_SQL = """
SELECT month, day, action, count(*) AS rows, count(DISTINCT user_id) AS users FROM user_log
GROUP BY month, day, action
"""


def preview_log_rows(spark: SparkSession, data_dir: str, offset: int = 5, n: int = 10) -> DataFrame:
    """A page of log rows: positions offset+1..offset+n in (user_id, logged_at,
    item_id, action) order, with their position."""
    return ranking.limit_offset(_log(spark, data_dir), n, offset,
                                ["user_id", "logged_at", "item_id", "action"])


def top_brands_by_views_on_day(spark: SparkSession, data_dir: str, month: int = 11, day: int = 11,
                               k: int = 10) -> DataFrame:
    """The ten most viewed brands on one date (default 11 November); rows
    with a NULL date or brand never count."""
    views = agg.filter_action(_log(spark, data_dir), VIEW).where(
        F.col("brand_id").isNotNull() & (F.col("month") == month) & (F.col("day") == day))
    counts = agg.group_count(views, "brand_id")
    return ranking.top_k(counts, "n", "brand_id", k).select("rank", "brand_id", "n")


TOP_BRANDS_BY_VIEWS_ON_DAY_SQL = """
WITH c AS (SELECT brand_id, count(*) AS n FROM user_log
           WHERE action = 0 AND brand_id IS NOT NULL AND month = 11 AND day = 11 GROUP BY brand_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, brand_id) AS INTEGER) AS rank,
                  brand_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def top_categories_by_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the ten categories with the most rows of any action."""
    return _top_per_province(_log(spark, data_dir), "cat_id")


TOP_CATEGORIES_BY_ATTENTION_SQL = """
WITH c AS (SELECT province, cat_id, count(*) AS n FROM user_log GROUP BY province, cat_id),
     r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province
                                                    ORDER BY n DESC, cat_id) AS INTEGER) AS rank,
                  cat_id, n FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def buyer_share_by_province_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province (as stored, NULL its own group), the share of its buyers
    under each settled gender (most frequent over all the user's rows, ties
    to the lowest, NULL if none).  A user buying in two provinces counts in
    both; within a province the shares sum to one.

    One scan: the provinces a user bought in are carried along while the gender
    is settled.  The province total is a window sum over the few gender rows of
    each province.
    """
    bought = F.collect_set(F.when(F.col("action") == PURCHASE, F.struct("province")))
    rows = _log(spark, data_dir).groupBy("user_id", "gender").agg(F.count(F.lit(1)).alias("_n"), bought.alias("_in"))
    best = F.min(F.struct(F.col("gender").isNull().alias("_null"), (-F.col("_n")).alias("_neg_n"), F.col("gender").alias("_v")))
    users = rows.groupBy("user_id").agg(best.alias("_best"), F.array_distinct(F.flatten(F.collect_list("_in"))).alias("_in"))
    counted = (users.select(F.col("_best._v").alias("gender"), F.explode("_in").alias("_p"))
               .groupBy(F.col("_p.province").alias("province"), "gender").agg(F.count(F.lit(1)).alias("buyers")))
    total = F.sum("buyers").over(Window.partitionBy("province"))
    return agg.with_share_of_total(counted, total, "buyers", "province_buyers")


BUYER_SHARE_BY_PROVINCE_AND_GENDER_SQL = """
WITH c AS (SELECT user_id, gender, count(*) AS n FROM user_log GROUP BY user_id, gender),
     r AS (SELECT user_id, gender,
                  row_number() OVER (PARTITION BY user_id
                                     ORDER BY (gender IS NULL), n DESC, gender) AS rk FROM c),
     p AS (SELECT DISTINCT province, user_id FROM user_log WHERE action = 2),
     g AS (SELECT p.province, r.gender, count(*) AS buyers FROM p JOIN r USING (user_id)
           WHERE rk = 1 GROUP BY p.province, r.gender)
SELECT province, gender, buyers, sum(buyers) OVER (PARTITION BY province) AS province_buyers,
       buyers::DOUBLE / sum(buyers) OVER (PARTITION BY province) AS share
FROM g
"""


def buyer_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the buyers won in each month buy again in later months.

    A buyer belongs to the month of their first purchase; ``share`` is the part
    of that month's buyers who buy in ``month``.
    """
    months = _purchases(spark, data_dir).where("month is not null").groupBy("user_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    counted = months.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("buyers"))
    # Every buyer of a cohort buys in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "month", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("share"))


BUYER_RETENTION_BY_MONTH_SQL = """
WITH b AS (SELECT DISTINCT user_id, month FROM user_log WHERE action = 2 AND month IS NOT NULL),
     c AS (SELECT user_id, min(month) AS cohort_month FROM b GROUP BY user_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, month, any_value(cohort_size) AS cohort_size, count(*) AS buyers,
       count(*)::DOUBLE / any_value(cohort_size) AS share
FROM b JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""
