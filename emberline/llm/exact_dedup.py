"""Exact de-duplication of texts by content hash, with a comparison of the bytes.

Texts are equal if they are identical after each run of white space (space and
``\\x09``-``\\x0D``) is replaced by one space. Rows are grouped by a 128-bit hash of that
form together with the form itself, so equal hashes of different texts stay apart.
Copies meet as partial aggregates within each task: a text that fills a third of the
table reaches the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.common import documents, drop_marked, stored

#: DuckDB form of the result, over a view ``documents``.
EXACT_DEDUP_SQL = """
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS body
    FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""


def one_spaced(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 128) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The row with the smallest id of each group of equal texts is kept. A null text
    counts as empty; empty texts are equal. Rows that repeat an id with the same text
    are members of one group, and all rows with the smallest id are marked kept. An
    empty table gives no rows. ``hash_bits`` (a multiple of 4) is lowered only to
    provoke collisions.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), one_spaced(F.col(text_col)).alias("body")).withColumn(
        "text_sha256", F.sha2("body", 256)
    )
    rows = bodies.withColumn("hash", F.substring("text_sha256", 1, hash_bits // 4))
    groups = stored(
        rows.groupBy("hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", "keep_id", "group_size"),
        "exact-groups",
    )
    collided = groups.groupBy("hash").count().where("count > 1").select("hash")
    if collided.isEmpty():
        return _joined(rows, groups.where("group_size > 1"), ["hash"])
    collided = stored(collided, "collided-hashes")
    suspects = rows.join(collided, "hash", "left_semi")
    apart = suspects.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return _joined(rows.join(collided, "hash", "left_anti"), groups.where("group_size > 1"), ["hash"]).unionByName(
        _joined(suspects, apart, ["hash", "body"])
    )


def _joined(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Rows with what their group has; rows without a group are alone in it."""
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        rows.select("doc_id", "text_sha256", *on)
        .join(groups, on, "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    groups = exact_groups(docs).where("group_size > 1").withColumnRenamed("text_sha256", "key")
    return drop_marked(docs, F.sha2(one_spaced(F.col("text")), 256), groups)


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_groups(documents(spark, folder))
