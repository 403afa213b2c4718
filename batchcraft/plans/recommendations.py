"""Items to offer each user on a coming day, learned from the log before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.functions.codes import PURCHASE
from batchcraft.operators import ranking
from batchcraft.session import new_work_path
from batchcraft.sources.tables import read_table

FESTIVAL = (11, 11)
# Purchases from this day on tell how much more likely users buy what they have looked at.
REHEARSAL = (11, 1)


def _before(month: int, day: int):
    return (F.col("month") < month) | ((F.col("month") == month) & (F.col("day") < day))


def _interest(past: DataFrame) -> float:
    """How many times likelier users buy an item after another action on it than anyone does.

    Learned inside the past: actions before the rehearsal, purchases after it.
    """
    pairs = past.groupBy("user_id", "item_id").agg(
        F.bool_or(_before(*REHEARSAL)).alias("seen"), F.bool_or(_before(*REHEARSAL) & (F.col("action") == PURCHASE)).alias("had"),
        F.bool_or(~_before(*REHEARSAL) & (F.col("action") == PURCHASE)).alias("buys"))
    items = pairs.groupBy("item_id").agg(F.count_if("buys").alias("buyers"), F.count_if(F.expr("seen and not had")).alias("interested"),
                                         F.count_if(F.expr("seen and not had and buys")).alias("bought"))
    users = past.agg(F.count_distinct("user_id")).first()[0]
    bought, by_chance = items.agg(F.sum("bought"), F.sum(F.col("interested") * F.col("buyers"))).first()
    return ((bought or 0) + 1) / ((by_chance or 0) / max(users, 1) + 1)


def recommend_festival_items(spark: SparkSession, data_dir: str, target: str | None = None, k: int = 10) -> DataFrame:
    """For every user known before 11 November, the ``k`` items they are likeliest to buy that day.

    Items rank by their purchases so far.  Those that the user has looked at weigh
    more, by a factor learned from earlier purchases.  What the user has bought is
    left out.  Below ``target`` (a new folder by default) lie the ``items`` and the
    ``hits``: how many offers were bought on the day, next to those of the same
    number of best-sellers.
    """
    target = target or new_work_path(spark, "festival_items")
    log = read_table(spark, data_dir, "user_log").select("user_id", "item_id", "month", "day", "action")
    past = log.where(_before(*FESTIVAL))
    interest = max(_interest(past), 1.0)

    pairs = past.groupBy("user_id", "item_id").agg(F.count_if(F.col("action") == PURCHASE).alias("purchases"))
    pairs.write.parquet(f"{target}/pairs")
    pairs = spark.read.parquet(f"{target}/pairs")
    sold = pairs.groupBy("item_id").agg(F.sum("purchases").alias("sold"))
    ranked = ranking.numbered(sold, [F.desc("sold"), F.col("item_id")])
    bought = pairs.where("purchases > 0").select("user_id", "item_id")
    # Of the first k items and one more for each that the user has bought, at least k are new to them.
    users = pairs.groupBy("user_id").agg((k + F.count_if(F.col("purchases") > 0)).alias("enough"))
    popular = (users.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), "enough")).alias("nth")).join(ranked, "nth")
               .join(bought, ["user_id", "item_id"], "left_anti").select("user_id", "item_id", F.col("sold").cast("double").alias("score")))
    seen = pairs.where("purchases = 0").join(sold, "item_id").select("user_id", "item_id", (F.col("sold") * interest).alias("score"))

    def best(offers: DataFrame) -> DataFrame:
        return ranking.top_k_per_group(offers.groupBy("user_id", "item_id").agg(F.max("score").alias("score")),
                                       "user_id", "score", "item_id", k).select("user_id", "rank", "item_id")

    best(popular.union(seen)).write.parquet(f"{target}/items")
    result = spark.read.parquet(f"{target}/items")
    on_the_day = log.where((F.col("month") == FESTIVAL[0]) & (F.col("day") == FESTIVAL[1]) & (F.col("action") == PURCHASE)).select("user_id", "item_id").distinct()
    counted = [offers.join(on_the_day, ["user_id", "item_id"]).agg(F.lit(name).alias("offers"), F.count("*").alias("hits"))
               for name, offers in (("learned", result), ("best_sellers", best(popular)))]
    counted[0].union(counted[1]).write.parquet(f"{target}/hits")
    return result
