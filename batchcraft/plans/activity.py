"""When users are active and when they buy: daily activity windows and the way from view to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.functions.codes import PURCHASE, VIEW
from batchcraft.functions.expressions import event_date
from batchcraft.sources.tables import read_table

WINDOWS = (1, 7, 30)


def _dated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with its date ``ds``, without rows that have no real date."""
    return read_table(spark, data_dir, "user_log").withColumn("ds", event_date().try_cast("date")).where("ds is not null")


def active_users_by_day(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Exact numbers of users and buyers active in the last 1, 7 and 30 days, for every date of the log.

    A user's active days are put in order.  Each of them makes the user count from
    that date until the window has passed or the next active day takes over.  So a
    user enters and leaves a window's total without being counted twice, and the
    totals are running sums of a few numbers per date.
    """
    days = _dated_log(spark, data_dir).groupBy("user_id", "ds").agg(F.max((F.col("action") == PURCHASE).cast("int")).alias("bought"))
    later = Window.partitionBy("user_id").orderBy("ds").rowsBetween(1, Window.unboundedFollowing)
    visits = days.withColumns({"next": F.min("ds").over(later), "next_purchase": F.min(F.when(F.col("bought") == 1, F.col("ds"))).over(later)})

    def steps(window: Column) -> Column:
        def step(ds: Column, users: int, buyers: Column) -> Column:
            return F.struct(ds.alias("ds"), F.lit(users).alias("users"), buyers.alias("buyers"))

        gone = F.date_add("ds", window)
        return F.array(step(F.col("ds"), 1, F.col("bought")), step(F.least("next", gone), -1, F.lit(0)),
                       step(F.least("next_purchase", gone), 0, -F.col("bought")))

    changes = (visits.select("*", F.explode(F.array(*(F.lit(w) for w in windows))).alias("window_days"))
               .select("window_days", F.inline(steps(F.col("window_days"))))
               .groupBy("window_days", "ds").agg(F.sum("users").alias("users"), F.sum("buyers").alias("buyers")))
    # One row per date and window from here on.
    span = days.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("ds")).select(
        "ds", F.explode(F.array(*(F.lit(w) for w in windows))).alias("window_days"))
    upto = Window.partitionBy("window_days").orderBy("ds")
    return calendar.join(changes, ["ds", "window_days"], "left").select("ds", "window_days", *(
        F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("users", "buyers")))


_DATED_SQL = """
SELECT *, try_cast(printf('2026-%02d-%02d', month, day) AS DATE) AS ds FROM user_log
WHERE try_cast(printf('2026-%02d-%02d', month, day) AS DATE) IS NOT NULL
"""

ACTIVE_USERS_BY_DAY_SQL = "WITH l AS (" + _DATED_SQL + """),
d AS (SELECT user_id, ds, max(action = 2) AS bought FROM l GROUP BY ALL),
c AS (SELECT unnest(generate_series((SELECT min(ds) FROM d), (SELECT max(ds) FROM d), INTERVAL 1 DAY))::DATE AS ds)
SELECT c.ds, w::INT AS window_days, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (bought) AS buyers
FROM c CROSS JOIN (VALUES (1), (7), (30)) t(w) LEFT JOIN d ON d.ds BETWEEN c.ds - (w - 1)::INT AND c.ds GROUP BY ALL
"""


def view_to_purchase_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many viewed items the same user then buys, and after how many days.

    A case is a user and an item of the category.  What counts is the first
    purchase on or after the date of the first view.
    """
    purchases = F.collect_set(F.when(F.col("action") == PURCHASE, F.col("ds")))
    cases = (_dated_log(spark, data_dir).where(F.col("action").isin(VIEW, PURCHASE)).groupBy("cat_id", "user_id", "item_id")
             .agg(F.min(F.when(F.col("action") == VIEW, F.col("ds"))).alias("viewed"), purchases.alias("purchases"))
             .where("viewed is not null"))
    days = F.date_diff(F.array_min(F.filter("purchases", lambda p: p >= F.col("viewed"))), "viewed")
    # Counts per number of days keep the median's state small.
    by_days = cases.groupBy("cat_id", days.alias("days")).agg(F.count("*").alias("n"))
    bought = F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("n"))), F.lit(0))
    return by_days.groupBy("cat_id").agg(
        F.sum("n").alias("viewed"), bought.alias("bought"), (bought / F.sum("n")).alias("conversion"),
        F.expr("percentile(days, 0.5, n)").alias("median_days"))


VIEW_TO_PURCHASE_BY_CATEGORY_SQL = "WITH l AS (" + _DATED_SQL + """),
v AS (SELECT cat_id, user_id, item_id, min(ds) AS viewed FROM l WHERE action = 0 GROUP BY ALL),
f AS (SELECT v.cat_id, v.user_id, v.item_id, v.viewed, min(l.ds) AS bought
      FROM v LEFT JOIN l ON l.action = 2 AND l.ds >= viewed AND l.cat_id = v.cat_id AND l.user_id = v.user_id AND l.item_id = v.item_id
      GROUP BY ALL),
b AS (SELECT cat_id, bought - viewed AS days FROM f)
SELECT cat_id, count(*) AS viewed, count(days) AS bought, count(days) / count(*) AS conversion, median(days) AS median_days
FROM b GROUP BY cat_id
"""
