"""Helpers shared by the training-text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import commit_parquet, fresh_dir, table_path

#: Text that a task works on at once; its numpy arrays take some thirty times as much.
SLICE_BYTES = 2 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that nothing recomputes it."""
    path = commit_parquet(df, fresh_dir(df.sparkSession, label))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wish: str) -> str:
    """A column name like ``wish`` that ``df`` does not have, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def matching(docs: DataFrame, key: Column, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined ('left_anti' or 'left_semi') with ``rows``, which have ``doc_id`` and the
    text's ``key``: an id alone may stand for several texts."""
    own_id, own_key = free_name(docs, "other_id"), free_name(docs, "other_key")
    rows = rows.select(F.col("doc_id").alias(own_id), F.col("key").alias(own_key))
    return docs.join(rows, (docs["doc_id"] == F.col(own_id)) & (key == F.col(own_key)), how)


def drop_marked(docs: DataFrame, key: Column, marked: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``marked`` (``doc_id, key, kept``, one row per document)
    does not keep, and with one row where id and key are equal."""
    marks = marked.groupBy("doc_id", "key").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    marks = stored(marks.where(~F.col("kept") | (F.col("n") > 1)), "marked-texts")
    rest = matching(docs, key, marks, "left_anti")
    again = marks.where("kept")
    if again.isEmpty():
        return rest
    name = free_name(docs, "key")
    one = matching(docs, key, again, "left_semi").withColumn(name, key).dropDuplicates(["doc_id", name]).drop(name)
    return rest.unionByName(one)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        begin = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > SLICE_BYTES:
                yield batch.slice(begin, i - begin)
                begin, held = i, 0
            held += size
        if begin < len(sizes):
            yield batch.slice(begin)
