"""Allows or blocks URLs by rules for hosts and paths.

A rule fits its host, all subdomains of it, and every path that starts with the rule's. Each
URL is expanded into the expressions that a rule for it could have: endings of its host with
beginnings of its path, in the lengths that occur among the rules. They meet the rules by
the first eight digits of their SHA-256, the whole digest confirms the match, and of all
that fit the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import table_path

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: For URLs that no rule fits.
DEFAULT_VERDICT = "allow"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``verdict, host, path`` of rules given as a list."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rule`` is the deciding rule as text, like ``org/``, and null if none fits; then
    ``default`` is the verdict. Of equally long rules the one for the longer host decides,
    then a blocking one. A URL that is null or has no ``://`` has neither host nor path.
    Repeated rows are judged each. Without pages or rules nothing fails.
    """
    rules = rules.select(
        "verdict",
        F.concat("host", "path").alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_chars"),
    )
    shapes = rules.agg(F.collect_set(F.struct("labels", "path_chars")).alias("shapes")).first()["shapes"]
    digest = F.sha2("rule", 256)
    listed = rules.select("verdict", F.col("rule"), F.col("labels"), digest.alias("rule_digest"), F.substring(digest, 1, 8).alias("short"))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    names = F.split("host", r"\.")
    expressions = [
        F.when(
            (F.size(names) >= s["labels"]) & (F.length("path") >= s["path_chars"]),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["path_chars"])),
        )
        for s in shapes
    ]
    found = F.array_distinct(F.array_compact(F.array(*expressions))) if expressions else F.array().cast("array<string>")
    expanded = urls.select("*", F.explode_outer(found).alias("expression")).withColumn("digest", F.sha2("expression", 256))
    fits = expanded.join(listed, (F.substring("digest", 1, 8) == F.col("short")) & (F.col("digest") == F.col("rule_digest")), "left")
    order = F.struct(F.length("rule").alias("chars"), "labels", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = fits.groupBy("row", "page_id", "host", "path").agg(F.max(F.when(F.col("rule").isNotNull(), order)).alias("best"))
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under ``RULES``."""
    return judged_urls(spark.read.parquet(table_path(folder, "pages")), rule_table(spark, RULES))
