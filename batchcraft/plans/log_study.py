"""The whole study of a shopping log, from raw lines to finished reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.functions.codes import PURCHASE, VIEW
from batchcraft.operators.aggregate import resolve_attribute
from batchcraft.plans.log_store import LOAD_LOG_FILES_SQL, load_log_files
from batchcraft.session import new_work_path

# Report: action (None for any), whether it is per province, and what it ranks.
REPORTS = {
    "items_by_attention": (None, True, "item_id"),
    "items_by_sales": (PURCHASE, True, "item_id"),
    "categories_by_sales": (PURCHASE, True, "cat_id"),
    "brands_by_views": (VIEW, False, "brand_id"),
    "buyers_by_gender": (PURCHASE, False, "gender"),
}


def shopping_reports_from_files(spark: SparkSession, data_dir: str, target: str | None = None, k: int = 10) -> DataFrame:
    """Load the raw log lines, clean the log, and rank items, categories, brands and buyers.

    Below ``target`` (a new folder by default) lie the loaded ``log`` with its
    rejected lines, the ``clean_log`` with one gender per user and tidy provinces,
    and a table for each report in ``reports``.  A later run on the same target
    adds new lines and replaces the cleaned log and the reports.
    """
    target = target or new_work_path(spark, "log_study")
    log = load_log_files(spark, data_dir, f"{target}/log")
    province = F.trim("province")
    (log.drop("gender").join(resolve_attribute(log, "user_id", "gender"), "user_id", "left")
     .withColumn("province", F.when(province != "", province)).write.mode("overwrite").parquet(f"{target}/clean_log"))
    clean = spark.read.parquet(f"{target}/clean_log")

    for report, (action, by_province, ranked) in REPORTS.items():
        rows = clean if action is None else clean.where(F.col("action") == action)
        if ranked == "brand_id":
            rows = rows.where("brand_id is not null")
        area = F.col("province") if by_province else F.lit(None).cast("string")
        n = F.count_distinct("user_id") if ranked == "gender" else F.count("*")
        counts = rows.groupBy(area.alias("province"), F.col(ranked).cast("long").alias("id")).agg(n.alias("n"))
        order = Window.partitionBy("province").orderBy(F.desc("n"), F.asc_nulls_last("id"))
        (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
         .select(F.lit(report).alias("report"), "province", "rank", "id", "n").write.mode("overwrite").parquet(f"{target}/reports/{report}"))
    return spark.read.parquet(*(f"{target}/reports/{report}" for report in REPORTS))


SHOPPING_REPORTS_FROM_FILES_SQL = "WITH l AS (" + LOAD_LOG_FILES_SQL + """),
c AS (SELECT user_id, gender, count(*) AS n FROM l WHERE gender IS NOT NULL GROUP BY ALL),
g AS (SELECT user_id, gender FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, gender) = 1),
r AS (SELECT l.* REPLACE (g.gender AS gender, nullif(trim(l.province, ' '), '') AS province) FROM l LEFT JOIN g USING (user_id)),
n AS (SELECT 'items_by_attention' AS report, province, item_id AS id, count(*) AS n FROM r GROUP BY ALL
      UNION ALL SELECT 'items_by_sales', province, item_id, count(*) FROM r WHERE action = 2 GROUP BY ALL
      UNION ALL SELECT 'categories_by_sales', province, cat_id, count(*) FROM r WHERE action = 2 GROUP BY ALL
      UNION ALL SELECT 'brands_by_views', NULL, brand_id, count(*) FROM r WHERE action = 0 AND brand_id IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'buyers_by_gender', NULL, gender, count(DISTINCT user_id) FROM r WHERE action = 2 GROUP BY ALL)
SELECT report, province, row_number() OVER (PARTITION BY report, province ORDER BY n DESC, id NULLS LAST) AS rank, id, n
FROM n QUALIFY rank <= 10
"""
