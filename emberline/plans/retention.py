"""How long users stay active after their first rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.columns import utc_date
from emberline.sources.tables import load_table


def user_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Users who began rating in the same month, and how many of them rated in each later one.

    Ratings are reduced to one row per user and month within the tasks, so a user's group
    never has more rows than there are months.
    """
    months = ratings.groupBy("user_id", F.trunc(utc_date("rated_at"), "month").alias("month")).agg(F.lit(1).alias("_one"))
    begun = months.select("month", F.min("month").over(Window.partitionBy("user_id")).alias("cohort"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    active = begun.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select(
        "cohort", "months_since", everyone.alias("cohort_users"), "active_users", (F.col("active_users") / everyone).alias("retention")
    )


USER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', rated_at AT TIME ZONE 'UTC') AS month FROM ratings),
c AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM c JOIN s USING (cohort) GROUP BY cohort, month, cohort_users
"""


def user_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_retention_cohorts(load_table(spark, data_dir, "ratings"))
