"""From raw documents to training sequences: reject poor documents, drop exact and near
copies, cut out repeated passages, and pack what is left.

Each stage reads what the stage before it wrote, so a lost executor costs no more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.bpe import vocabulary
from emberline.llm.common import documents, stored
from emberline.llm.exact_dedup import drop_exact_copies
from emberline.llm.packing import pack
from emberline.llm.quality import drop_poor
from emberline.llm.simhash import drop_near_copies
from emberline.llm.substring_dedup import drop_repeats


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_poor(docs)


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def substring_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return drop_repeats(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its ids and its place in the training sequences."""
    return pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("substring dedup", substring_dedup_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
