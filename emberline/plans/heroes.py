"""Hero co-appearance graph analyses: degrees, extremes, neighbour lists,
breadth-first searches and connected components.

The graph arrives as adjacency text (``hero_links.line``) and names as a separate
table. Degrees are per-line token counts summed per hero, so hub heroes with many
lines are reduced inside each task; searches persist every level (see
``emberline.operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.graph import (
    bfs_distances,
    bfs_expand,
    bfs_merge,
    bfs_progress,
    connected_components,
    degrees_of_separation,
    edge_list,
    multi_source_bfs,
    parse_adjacency,
    shortest_chain,
    vertex_degree,
)
from emberline.operators.influence import influence
from emberline.operators.relational import join_scalar_aggregate, observe_count, top_k, top_one
from emberline.sources.files import scan_csv_space_delimited
from emberline.sources.tables import HEROES_SCHEMA, load_table

SOURCE_HERO = 5306
TARGET_HERO = 14
MAX_DEPTH = 10


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hero_links")


# DuckDB form of the adjacency parsing, shared by the DuckDB SQL below.
_TOKENS_SQL = r"""
WITH RECURSIVE toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM hero_links WHERE regexp_replace(line, '\s', '', 'g') <> ''),
deg AS (SELECT CAST(t[1] AS BIGINT) AS hero_id, CAST(sum(len(t) - 1) AS BIGINT) AS degree FROM toks GROUP BY 1)
"""


def hero_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(_links(spark, data_dir))


def hero_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_degree(_links(spark, data_dir))


HERO_DEGREES_SQL = _TOKENS_SQL + "SELECT hero_id, degree FROM deg"


def hero_degrees_space_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_degree(_links(spark, data_dir), tokenizer="space")


HERO_DEGREES_SPACE_SPLIT_SQL = """
SELECT CAST(string_split(line, ' ')[1] AS BIGINT) AS hero_id,
       CAST(sum(len(string_split(line, ' ')) - 1) AS BIGINT) AS degree
FROM hero_links WHERE line <> '' GROUP BY 1
"""


def most_connected(degrees: DataFrame, heroes: DataFrame) -> DataFrame:
    """The hero of greatest degree (smallest id on ties) with its name, NULL if unnamed."""
    best = top_one(degrees, "degree", tie_break=["hero_id"])
    return best.join(heroes.select("hero_id", "name"), "hero_id", "left").select("hero_id", "name", "degree")


def most_connected_hero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_connected(vertex_degree(_links(spark, data_dir)), load_table(spark, data_dir, "heroes"))


MOST_CONNECTED_HERO_SQL = _TOKENS_SQL + """
SELECT d.hero_id, h.name, d.degree FROM deg d LEFT JOIN heroes h USING (hero_id)
ORDER BY d.degree DESC, d.hero_id LIMIT 1
"""


def least_connected(degrees: DataFrame, heroes: DataFrame) -> DataFrame:
    """Every named hero at the least degree of the whole graph (named or not)."""
    lowest = join_scalar_aggregate(degrees, "degree", "min")
    return lowest.join(heroes.select("hero_id", "name"), "hero_id", "inner").select("hero_id", "name", "degree").orderBy(
        "hero_id"
    )


def least_connected_heroes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_connected(vertex_degree(_links(spark, data_dir)), load_table(spark, data_dir, "heroes"))


LEAST_CONNECTED_HEROES_SQL = _TOKENS_SQL + """
SELECT d.hero_id, h.name, d.degree FROM deg d JOIN heroes h USING (hero_id)
WHERE d.degree = (SELECT min(degree) FROM deg) ORDER BY d.hero_id
"""


def least_connected_names(degrees: DataFrame, heroes: DataFrame) -> DataFrame:
    """One row: the least degree and the sorted names of the named heroes at it."""
    lowest = join_scalar_aggregate(degrees, "degree", "min")
    named = lowest.join(heroes.select("hero_id", "name"), "hero_id", "left")
    return named.agg(F.min("degree").alias("degree"), F.sort_array(F.collect_list("name")).alias("names"))


def least_connected_names_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_connected_names(vertex_degree(_links(spark, data_dir)), load_table(spark, data_dir, "heroes"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("heroes")).orderBy("degree")


def hero_degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_distribution(vertex_degree(_links(spark, data_dir)))


HERO_DEGREE_DISTRIBUTION_SQL = _TOKENS_SQL + "SELECT degree, count(*) AS heroes FROM deg GROUP BY degree ORDER BY degree"


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """Per hero heading a line: sorted distinct neighbours and its edge count."""
    return edges.groupBy(F.col("src").alias("hero_id")).agg(
        F.sort_array(F.collect_set("dst")).alias("neighbours"),
        F.count("dst").alias("n_edges"),
    )


def hero_neighbour_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_lists(parse_adjacency(_links(spark, data_dir)))


def edges_into_count(lines: DataFrame, target: int = TARGET_HERO) -> DataFrame:
    """Edges pointing at ``target``, counted as a metric of one pass over the edges.

    The count is an observed aggregate of the pass's own tasks (a single stage, so
    a retried task's partial result replaces rather than adds to the first).
    """
    observed, obs = observe_count(edge_list(lines), F.col("dst") == F.lit(target))
    observed.write.format("noop").mode("overwrite").save()
    n = obs.get["n"]
    return lines.sparkSession.createDataFrame([(int(n),)], "n bigint")


def edges_into_hero_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_into_count(_links(spark, data_dir))


EDGES_INTO_HERO_COUNT_SQL = r"""
WITH toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM hero_links WHERE regexp_replace(line, '\s', '', 'g') <> '')
SELECT count(*) AS n FROM (SELECT unnest(t[2:]) AS d FROM toks) WHERE CAST(d AS BIGINT) = 14
"""


# ------------------------------------------------------------------ searches


def degrees_of_separation_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return degrees_of_separation(edge_list(_links(spark, data_dir)), SOURCE_HERO, TARGET_HERO, MAX_DEPTH, state_dir)


def hero_bfs_distances_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return bfs_distances(edge_list(_links(spark, data_dir)), SOURCE_HERO, MAX_DEPTH, state_dir).select(
        "hero_id", "distance"
    )


def hero_bfs_progress_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    links = _links(spark, data_dir)
    levels = bfs_distances(edge_list(links), SOURCE_HERO, MAX_DEPTH, state_dir)
    return bfs_progress(levels, vertex_degree(links))


def bfs_expand_round_two_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Second-round candidates: one per edge leaving a hero one hop from the source."""
    edges = edge_list(_links(spark, data_dir))
    levels = bfs_distances(edges, SOURCE_HERO, 1, state_dir)
    return bfs_expand(levels.where(F.col("distance") == 1), edges, 2)


def bfs_merge_round_two_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reached set after two rounds: the seed and first level merged with round-two candidates."""
    edges = edge_list(_links(spark, data_dir))
    levels = bfs_distances(edges, SOURCE_HERO, 1, state_dir)
    candidates = bfs_expand(levels.where(F.col("distance") == 1), edges, 2)
    return bfs_merge(levels, candidates)


def hero_connected_components_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return connected_components(parse_adjacency(_links(spark, data_dir)), state_dir)


def search_from_busiest(lines: DataFrame, n_sources: int = 40, max_depth: int = MAX_DEPTH, state_dir: str | None = None) -> DataFrame:
    """Search levels of the ``n_sources`` heroes of greatest out-degree, all searched together,
    one durable level at a time."""
    busiest = top_k(vertex_degree(lines), "degree", n_sources, tie_break=["hero_id"])
    return multi_source_bfs(edge_list(lines), busiest.select(F.col("hero_id").alias("source")), max_depth, state_dir, count_edges=False)


def reach_within_bound(lines: DataFrame, n_sources: int = 40, max_depth: int = MAX_DEPTH, state_dir: str | None = None) -> DataFrame:
    """For each of the busiest heroes: heroes reached within ``max_depth`` hops (itself
    included) and the greatest distance."""
    levels = search_from_busiest(lines, n_sources, max_depth, state_dir)
    return levels.groupBy(F.col("source").alias("hero_id")).agg(
        F.count(F.lit(1)).alias("reached"), F.max("distance").cast("int").alias("max_distance")
    )


def level_sizes_by_source(lines: DataFrame, n_sources: int = 40, max_depth: int = MAX_DEPTH, state_dir: str | None = None) -> DataFrame:
    """For each of the busiest heroes: how many heroes lie at each distance from it."""
    levels = search_from_busiest(lines, n_sources, max_depth, state_dir)
    return levels.groupBy(F.col("source").alias("hero_id"), "distance").agg(F.count(F.lit(1)).alias("heroes"))


def hero_reach_within_bound_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return reach_within_bound(_links(spark, data_dir), state_dir=state_dir)


def hero_bfs_level_sizes_by_source_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return level_sizes_by_source(_links(spark, data_dir), state_dir=state_dir)


def _named(rows: DataFrame, heroes: DataFrame) -> DataFrame:
    """``rows`` with the heroes' names after their ids, NULL for those without one."""
    name = heroes.select("hero_id", "name")
    at = rows.columns.index("hero_id") + 1
    return rows.join(name, "hero_id", "left").select(*rows.columns[:at], "name", *rows.columns[at:])


def hero_shortest_chain_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The heroes on the shortest chain of co-appearances between two heroes."""
    chain = shortest_chain(edge_list(_links(spark, data_dir)), SOURCE_HERO, TARGET_HERO, MAX_DEPTH, state_dir)
    return _named(chain, load_table(spark, data_dir, "heroes")).orderBy("step")


def hero_influence_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every hero's influence: links from influential heroes count for more."""
    return _named(influence(parse_adjacency(_links(spark, data_dir)), state_dir=state_dir), load_table(spark, data_dir, "heroes"))


def read_heroes_space_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Hero names from ``id "NAME"`` lines: space-delimited, names quoted."""
    return scan_csv_space_delimited(spark, path, HEROES_SCHEMA)


# DuckDB SQL for the searches: a recursive walk over (hero, depth) pairs,
# deduplicated by UNION, bounded by the depth limit.
_EDGES_SQL = r"""
WITH RECURSIVE toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM hero_links WHERE regexp_replace(line, '\s', '', 'g') <> ''),
e AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks),
deg AS (SELECT CAST(t[1] AS BIGINT) AS hero_id, CAST(sum(len(t) - 1) AS BIGINT) AS degree FROM toks GROUP BY 1),
walk(hero_id, d) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.hero_id WHERE walk.d < 10),
dist AS (SELECT hero_id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY hero_id)
"""

HERO_BFS_DISTANCES_SQL = _EDGES_SQL + "SELECT hero_id, distance FROM dist"

HERO_BFS_PROGRESS_SQL = _EDGES_SQL + """
SELECT distance, count(*) AS heroes, CAST(coalesce(sum(degree), 0) AS BIGINT) AS edges_out
FROM dist LEFT JOIN deg USING (hero_id) GROUP BY distance ORDER BY distance
"""

DEGREES_OF_SEPARATION_SQL = _EDGES_SQL + """
, hit AS (SELECT distance FROM dist WHERE hero_id = 14)
SELECT CAST(5306 AS BIGINT) AS source, CAST(14 AS BIGINT) AS target,
       (SELECT count(*) FROM hit) > 0 AS found, (SELECT distance FROM hit) AS distance,
       CAST(CASE WHEN (SELECT distance FROM hit) = 0 THEN 0 ELSE (
         SELECT count(*) FROM e JOIN dist ON dist.hero_id = e.src
         WHERE e.dst = 14 AND dist.distance = (SELECT distance FROM hit) - 1) END AS BIGINT) AS directions
"""

BFS_EXPAND_ROUND_TWO_SQL = _EDGES_SQL + """
SELECT e.dst AS hero_id, 2 AS distance FROM e JOIN dist ON dist.hero_id = e.src WHERE dist.distance = 1
"""

BFS_MERGE_ROUND_TWO_SQL = _EDGES_SQL + "SELECT hero_id, distance FROM dist WHERE distance <= 2"

HERO_EDGES_SQL = r"""
WITH toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM hero_links WHERE regexp_replace(line, '\s', '', 'g') <> '')
SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks WHERE len(t) > 1
UNION ALL SELECT CAST(t[1] AS BIGINT), NULL FROM toks WHERE len(t) = 1
"""

HERO_NEIGHBOUR_LISTS_SQL = _TOKENS_SQL + """
, e AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks)
SELECT d.hero_id, coalesce(list_sort(list_distinct(list(e.dst) FILTER (WHERE e.dst IS NOT NULL))), []) AS neighbours,
       count(e.dst) AS n_edges
FROM deg d LEFT JOIN e ON e.src = d.hero_id GROUP BY d.hero_id
"""

LEAST_CONNECTED_NAMES_LIST_SQL = _TOKENS_SQL + """
SELECT min(d.degree) AS degree, coalesce(list_sort(list(h.name) FILTER (WHERE h.name IS NOT NULL)), []) AS names
FROM deg d LEFT JOIN heroes h USING (hero_id) WHERE d.degree = (SELECT min(degree) FROM deg)
"""

HERO_CONNECTED_COMPONENTS_SQL = r"""
WITH RECURSIVE toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM hero_links WHERE regexp_replace(line, '\s', '', 'g') <> ''),
e AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks),
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
verts AS (SELECT CAST(t[1] AS BIGINT) AS v FROM toks UNION SELECT dst FROM e),
reach(v, r) AS (SELECT v, v FROM verts UNION SELECT reach.v, und.b FROM reach JOIN und ON und.a = reach.r)
SELECT v AS hero_id, min(r) AS component_id FROM reach GROUP BY v
"""

HERO_REACH_WITHIN_BOUND_SQL = _TOKENS_SQL + r"""
, e AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks),
srcs AS (SELECT hero_id AS s FROM deg ORDER BY degree DESC, hero_id LIMIT 40),
walk(s, hero_id, d) AS (
  SELECT s, s, 0 FROM srcs
  UNION SELECT walk.s, e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.hero_id WHERE walk.d < 10),
dist AS (SELECT s, hero_id, min(d) AS d FROM walk GROUP BY s, hero_id)
SELECT s AS hero_id, count(*) AS reached, CAST(max(d) AS INTEGER) AS max_distance FROM dist GROUP BY s
"""

HERO_BFS_LEVEL_SIZES_BY_SOURCE_SQL = _TOKENS_SQL + r"""
, e AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks),
srcs AS (SELECT hero_id AS s FROM deg ORDER BY degree DESC, hero_id LIMIT 40),
walk(s, hero_id, d) AS (
  SELECT s, s, 0 FROM srcs
  UNION SELECT walk.s, e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.hero_id WHERE walk.d < 10),
dist AS (SELECT s, hero_id, min(d) AS d FROM walk GROUP BY s, hero_id)
SELECT s AS hero_id, CAST(d AS INTEGER) AS distance, count(*) AS heroes FROM dist GROUP BY s, d
"""

# Distances to the target lead the chain from the source: each step takes the smallest
# neighbour that is one edge nearer.
HERO_SHORTEST_CHAIN_SQL = r"""
WITH RECURSIVE toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
  FROM hero_links WHERE regexp_replace(line, '\s', '', 'g') <> ''),
e AS (SELECT DISTINCT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks),
back(hero_id, d) AS (
  SELECT CAST(14 AS BIGINT), 0 UNION SELECT e.src, back.d + 1 FROM back JOIN e ON e.dst = back.hero_id WHERE back.d < 10),
away AS (SELECT hero_id, min(d) AS d FROM back GROUP BY hero_id),
nearer AS (
  SELECT e.src, min(e.dst) AS dst FROM e JOIN away a ON a.hero_id = e.src JOIN away b ON b.hero_id = e.dst
  WHERE b.d = a.d - 1 GROUP BY e.src),
chain(step, hero_id) AS (
  SELECT 0, hero_id FROM away WHERE hero_id = 5306
  UNION ALL SELECT step + 1, nearer.dst FROM chain JOIN nearer ON nearer.src = chain.hero_id)
SELECT step, hero_id, name FROM chain LEFT JOIN heroes USING (hero_id) ORDER BY step
"""
