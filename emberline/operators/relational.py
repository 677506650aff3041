"""Relational building blocks: views and SQL, projections, filters, joins,
aggregates, ordering and limits.

They are thin, composable functions from DataFrames to DataFrames. Catalyst sees
one declarative plan per job, so predicates reach the Parquet scan, unused columns
are pruned, and grouped aggregates run as partial (map-side) plus final stages.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.columns import cast_text

# Dimension sides up to this many rows may be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- SQL surface


def sql_over_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Registers ``df`` as a session-scoped temporary view and runs ``query`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query or f"SELECT * FROM {name}")


# ---------------------------------------------------- projections and filters


def project_columns(df: DataFrame, *cols: Column | str) -> DataFrame:
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Renames by name (a mapping) or by position (a list of new names)."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df.toDF(*mapping)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Casts the named columns; bad text becomes NULL unless ``strict``."""
    return df.withColumns({name: cast_text(name, t, strict) for name, t in types.items()})


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def filter_compound(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def lookup_by_key(df: DataFrame, key: str, value: object, col: str) -> DataFrame:
    """The ``col`` of every row whose ``key`` equals ``value``; no rows if absent."""
    return df.where(F.col(key) == F.lit(value)).select(col)


# ---------------------------------------------------------------------- joins


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when a count proves it small enough.

    Over the bound the frame is returned unmarked and Spark plans a shuffle join,
    so the broadcast never grows with the data.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join: unmatched facts drop out, a duplicated key multiplies rows."""
    return fact.join(dim, on, "inner")


def join_aggregates(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join of two per-key aggregates; a NULL key never matches and drops out."""
    return left.join(right, on, "inner")


def join_coerced_key(left: DataFrame, right: DataFrame, on: str, key_type: str = "bigint") -> DataFrame:
    """Equi-join after casting both keys to ``key_type`` (text ids to integer ids)."""
    return left.withColumn(on, F.col(on).try_cast(key_type)).join(
        right.withColumn(on, F.col(on).try_cast(key_type)), on, "inner"
    )


# Groups with more rows than this have their pair expansion spread over several tasks.
DEFAULT_GROUP_SPLIT_ROWS = 20_000
# Pairs that one task makes, on average, and the most tasks that are started for that.
DEFAULT_TASK_PAIRS = 16_000_000
MOST_PAIR_TASKS = 10_000


def join_self_pairs(
    df: DataFrame,
    group: str,
    item: str,
    values: Sequence[str],
    suffixes: tuple[str, str] = ("_a", "_b"),
    max_group_rows: int = DEFAULT_GROUP_SPLIT_ROWS,
    task_pairs: int = DEFAULT_TASK_PAIRS,
) -> DataFrame:
    """Every unordered pair of rows within a group, once, with ``a.item < b.item``.

    Output columns: ``group``, ``item<sa>``, ``item<sb>`` and each value column with
    both suffixes. It is a sort-merge equi-join on the group with a ``<`` residual,
    never a nested loop or a broadcast of either side.

    A group of more than ``max_group_rows`` rows is cut into ``n = ceil(rows /
    max_group_rows)`` blocks by a hash of the row. Its pairs are made in a grid of
    ``n * n`` cells, each of which meets one block with another, so a cell holds about
    ``max_group_rows`` rows of either side however large the group is. One grouped count
    finds such groups, and their list is broadcast only if it is short; without any, no
    row is cut or copied.

    The same count tells how many pairs there will be. The join gets a task for every
    ``task_pairs`` of them, and no fewer tasks than the configured shuffle width.
    """
    sa, sb = suffixes
    sizes = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.col("_rows").cast("double")
    pairs, large = sizes.agg(F.sum(rows * (rows - 1) / 2), F.count_if(F.col("_rows") > max_group_rows)).first()
    row, column, row2, column2 = [], [], [], []
    if large:
        hot = sizes.where(F.col("_rows") > max_group_rows).select(group, F.ceil(F.col("_rows") / F.lit(max_group_rows)).cast("int").alias("_n"))
        df = df.join(F.broadcast(hot) if large <= DEFAULT_BROADCAST_ROWS else hot, group, "left").withColumn("_n", F.coalesce("_n", F.lit(1)))
        block = F.pmod(F.xxhash64(item, *values), F.col("_n")).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
        row, column = [block.alias("_row")], [others.alias("_column")]
        row2, column2 = [others.alias("_row2")], [block.alias("_column2")]
    a = df.select(F.col(group).alias("_g"), F.col(item).alias(item + sa), *[F.col(v).alias(v + sa) for v in values], *row, *column)
    b = df.select(F.col(group).alias("_g2"), F.col(item).alias(item + sb), *[F.col(v).alias(v + sb) for v in values], *row2, *column2)
    cell = ["_g", "_row", "_column"] if large else ["_g"]
    same_cell = reduce(Column.__and__, [F.col(c) == F.col(c + "2") for c in cell])
    out = [item + sa, item + sb] + [v + sfx for sfx in suffixes for v in values]
    # The output is quadratic in the input, so the join's parallelism follows the pairs
    # instead of being coalesced by input size; both sides are the same size, so neither
    # is broadcast (sort-merge, can spill).
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = max(width, min(MOST_PAIR_TASKS, ceil((pairs or 0) / task_pairs)))
    a = a.repartition(width, *cell)
    b = b.repartition(width, *[c + "2" for c in cell])
    met = a.join(b.hint("merge"), same_cell & (F.col(item + sa) < F.col(item + sb)), "inner")
    return met.select(F.col("_g").alias(group), *out)


# Rows of one key that a join may leave to a single task.
DEFAULT_KEY_SPLIT_ROWS = 200_000


def frequent_keys(df: DataFrame, key: str, max_rows: int = DEFAULT_KEY_SPLIT_ROWS) -> DataFrame:
    """``(key, _parts)``: each key of more than ``max_rows`` rows, and into how many parts of
    about that size its rows can be cut. At most one key per ``max_rows`` rows is listed."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max_rows)
    return sizes.select(key, F.ceil(F.col("_rows") / F.lit(max_rows)).cast("int").alias("_parts"))


def join_frequent(fact: DataFrame, dim: DataFrame, on: str, frequent: DataFrame) -> DataFrame:
    """Inner equi-join that deals the rows of a frequent key over several tasks.

    ``frequent`` comes from ``frequent_keys(fact, on)``. Each part of such a key meets its own
    copy of the key's rows in ``dim``, so ``dim`` should have few rows per key. The result is
    that of a plain join.
    """
    listed = frequent.count()
    if not listed:
        return fact.join(dim, on)
    known = F.broadcast(frequent) if listed <= DEFAULT_BROADCAST_ROWS else frequent
    parts = F.coalesce("_parts", F.lit(1))
    dealt = fact.join(known, on, "left").withColumn("_part", F.pmod(F.xxhash64(*fact.columns), parts).cast("int"))
    copied = dim.join(known, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [on, "_part"]).drop("_part")


def pick_one_per_key(dim: DataFrame, on: str, value: str, order_by: str | None = None) -> DataFrame:
    """One ``value`` per key: the one of the greatest ``order_by``, or else the greatest value."""
    if order_by:
        return dim.groupBy(on).agg(F.max_by(value, order_by).alias(value))
    return dim.groupBy(on).agg(F.max(value).alias(value))


def join_broadcast_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    value: str,
    on_missing: str = "error",
    order_by: str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Map-side lookup keeping exactly one output row per fact row.

    Duplicated keys in ``dim`` collapse to one value first (see ``pick_one_per_key``).
    ``on_missing="error"`` fails the job on a key absent from ``dim``; ``"null"``
    yields NULL instead. The lookup side is broadcast only when its row count is
    within ``max_rows``.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    lookup = pick_one_per_key(dim, on, value, order_by).withColumn("_found", F.lit(True))
    joined = fact.join(bounded_broadcast(lookup, max_rows), on, "left")
    if on_missing == "error":
        missing = F.raise_error(F.concat(F.lit(f"unknown {on}: "), F.col(on).cast("string")))
        joined = joined.withColumn(value, F.when(F.col("_found"), F.col(value)).otherwise(missing.cast(dim.schema[value].dataType)))
    return joined.drop("_found")


def join_scalar_aggregate(df: DataFrame, col: str, agg: str = "min") -> DataFrame:
    """Rows whose ``col`` equals the table-wide aggregate (``min`` or ``max``) of it.

    The one-row aggregate joins back as a broadcast left-semi join, in one plan.
    """
    fn = {"min": F.min, "max": F.max}[agg]
    target = df.agg(fn(col).alias("_target"))
    return df.join(F.broadcast(target), F.col(col) == F.col("_target"), "left_semi")


# ----------------------------------------------------------------- aggregates


def count_by_value(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def count_by_keys(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(key).agg(F.sum(col).alias(name or f"sum_{col}"))


def mean_by_key(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(key).agg(F.avg(col).alias(name or f"avg_{col}"))


def min_by_key(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(key).agg(F.min(col).alias(name or f"min_{col}"))


def max_by_key(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(key).agg(F.max(col).alias(name or f"max_{col}"))


def global_min(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    return df.agg(F.min(col).alias(name or f"min_{col}"))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def collect_values(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """All non-NULL values of ``col`` as one sorted array, duplicates kept.

    Meant for results already reduced to a small set (such as the ties at a minimum).
    """
    return df.agg(F.sort_array(F.collect_list(col)).alias(name or col))


def aggregate_expressions(df: DataFrame, keys: Sequence[str], exprs: Iterable[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*exprs)


# ------------------------------------------------------ ordering and limiting


def sort_ascending(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def sort_descending(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols])


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break``.

    A name in ``tie_break`` sorts ascending with NULL first; a ``Column`` is used as
    the sort order it already states. ``orderBy`` plus ``limit`` plans as
    ``TakeOrderedAndProject``: each task keeps only its own top ``k`` before one
    small merge.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in tie_break]
    return df.orderBy(*order).limit(k)


def top_one(df: DataFrame, by: str, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    return top_k(df, by, 1, tie_break)


def limit_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, the default preview size."""
    return df.limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# ---------------------------------------------------------------- observations


def observe_count(df: DataFrame, predicate: Column, name: str = "matches") -> tuple[DataFrame, Observation]:
    """Attaches a count of rows matching ``predicate`` to the next action over ``df``.

    The metric is an aggregate carried by the action's own tasks; read it from the
    returned ``Observation`` after the action has run.
    """
    obs = Observation(name)
    return df.observe(obs, F.count_if(predicate).alias("n")), obs
