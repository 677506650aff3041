"""Graph operators over adjacency text: edge lists, degrees, breadth-first search
from one or many sources, and connected components.

An adjacency line holds a vertex id followed by the ids of its neighbours; a
vertex's neighbours may be spread over several lines anywhere in the input, and
repeated lines or ids repeat edges. Searches keep one durable folder per level
under a state folder (in the shared checkpoint location by default): a stopped
run resumes from the last finished level, lineage never grows across rounds, and
only the current frontier is joined to the edges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from emberline.functions.columns import is_blank, split_literal, split_whitespace
from emberline.operators.relational import DEFAULT_KEY_SPLIT_ROWS, frequent_keys, join_frequent
from emberline.session import _join, commit_parquet, committed, durable, fresh_dir

# --------------------------------------------------------------- parsing


def parse_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(src, dst)`` per listed neighbour; a line holding only its id gives ``dst`` NULL.

    Blank lines give nothing. Lines are trimmed and split on runs of white space.
    """
    tokens = split_whitespace(col)
    return (
        lines.where(~is_blank(col))
        .select(tokens.alias("_t"))
        .select(
            F.get("_t", 0).try_cast("bigint").alias("src"),
            F.explode_outer(F.slice("_t", 2, F.greatest(F.array_size("_t") - 1, F.lit(0)))).alias("_d"),
        )
        .select("src", F.col("_d").try_cast("bigint").alias("dst"))
    )


def edge_list(lines: DataFrame, col: str = "line") -> DataFrame:
    """Directed edges ``(src, dst)`` from adjacency lines, repeats kept."""
    return parse_adjacency(lines, col).where(F.col("dst").isNotNull())


def vertex_degree(lines: DataFrame, col: str = "line", tokenizer: str = "whitespace") -> DataFrame:
    """Out-degree ``(hero_id, degree)`` of every vertex heading a line, summed over its lines.

    ``tokenizer="whitespace"`` trims and splits on white-space runs and skips blank
    lines. ``"space"`` splits on each single space with no trimming and skips only
    empty lines, so stray spaces count as (empty) neighbours. The per-line count
    needs no explode; the sum is a partial aggregate, so hub vertices with many
    lines are reduced inside each task.
    """
    if tokenizer == "whitespace":
        base = lines.where(~is_blank(col))
        tokens = split_whitespace(col)
    elif tokenizer == "space":
        base = lines.where(F.col(col).isNotNull() & (F.col(col) != ""))
        tokens = split_literal(col, " ")
    else:
        raise ValueError("tokenizer must be 'whitespace' or 'space'")
    per_line = base.select(tokens.alias("_t")).select(
        F.get("_t", 0).try_cast("bigint").alias("hero_id"),
        (F.array_size("_t") - 1).cast("bigint").alias("_n"),
    )
    return per_line.groupBy("hero_id").agg(F.sum("_n").alias("degree"))


# ------------------------------------------------------ breadth-first search


# Layouts of the persisted search state; reading with them skips footer inference.
EDGES_SCHEMA = "src bigint, dst bigint"
LEVEL_SCHEMA = "source bigint, hero_id bigint, distance int, in_edges bigint"


@dataclass
class SearchState:
    """Durable layout of a search: persisted edges plus one folder per level."""

    root: str

    @property
    def edges(self) -> str:
        return _join(self.root, "edges")

    def level(self, d: int) -> str:
        return _join(self.root, f"level={d}")


def same_request(root: str, edges: DataFrame, *asked: object) -> None:
    """Notes what a state folder is for, or fails if it holds the state of something else."""
    spark, prefix = edges.sparkSession, _join(root, "request")
    own = repr((sorted(edges.inputFiles()), *asked))
    known = committed(spark, prefix)
    if known is None:
        commit_parquet(spark.range(1).select(F.lit(own).alias("request")), prefix)
    elif spark.read.parquet(known).first()["request"] != own:
        raise ValueError(f"{root} holds the state of another search or of other input; use a new folder")


def multi_source_bfs(
    edges: DataFrame,
    sources: DataFrame,
    max_depth: int = 10,
    state_dir: str | None = None,
    target: int | None = None,
    count_edges: bool = True,
) -> DataFrame:
    """Least hop distance from each source to every vertex within ``max_depth``.

    ``sources`` has one column ``source``. Returns
    ``(source, hero_id, distance, in_edges)``, where ``in_edges`` counts the edges
    (repeats included) from the previous level into the vertex; every source is at
    distance 0. Each level is written to ``state_dir`` before the next starts and
    an existing, committed level is reused, so an interrupted run resumes where it
    stopped. With ``target`` the search for that single vertex stops at the first
    level that reaches it.

    Per level the frontier alone is joined to the edges (broadcast when small,
    otherwise a shuffle join whose skewed hub partitions adaptive execution
    splits), grouped by destination, and anti-joined against the vertices reached
    so far.

    Without ``count_edges`` there is no column ``in_edges``, and ``target`` is not used. Up to
    63 sources then share a row for each vertex, so a level costs about as much as for one.
    """
    if not count_edges:
        return _search_together(edges, sources, max_depth, state_dir)
    spark = edges.sparkSession
    state = SearchState(state_dir or fresh_dir(spark, "bfs"))
    if state_dir:
        asked = sources.select(F.col("source").cast("bigint").alias("source")).distinct()
        same_request(state.root, edges, asked.agg(F.count("*"), F.bit_xor(F.xxhash64("source"))).first(), target)
    edges_path = committed(spark, state.edges) or commit_parquet(
        edges.where(F.col("dst").isNotNull() & F.col("src").isNotNull()).select("src", "dst"), state.edges
    )
    stored_edges = spark.read.schema(EDGES_SCHEMA).parquet(edges_path)
    levels = spark.read.schema(LEVEL_SCHEMA)
    hit_target = F.col("hero_id") == F.lit(target if target is not None else -1)

    def write_level(d: int, rows: DataFrame) -> tuple[str, int, bool]:
        # Size and target hit come from the write job's own tasks (one job per level).
        obs = Observation(f"bfs-level-{d}")
        path = commit_parquet(
            rows.observe(obs, F.count(F.lit(1)).alias("n"), F.count_if(hit_target).alias("hits")), state.level(d)
        )
        return path, int(obs.get["n"]), obs.get["hits"] > 0

    def summarize(path: str) -> tuple[int, bool]:
        row = levels.parquet(path).agg(F.count(F.lit(1)).alias("n"), F.count_if(hit_target).alias("hits")).first()
        return int(row["n"]), row["hits"] > 0

    level_paths = []
    last = None
    path0 = committed(spark, state.level(0))
    if path0 is None:
        seed = (
            sources.select(F.col("source").cast("bigint").alias("source"))
            .distinct()
            .select(
                "source",
                F.col("source").alias("hero_id"),
                F.lit(0).cast("int").alias("distance"),
                F.lit(0).cast("bigint").alias("in_edges"),
            )
        )
        path0, n, hit = write_level(0, seed)
        last = (n, hit)
    level_paths.append(path0)
    for d in range(1, max_depth + 1):
        done = committed(spark, state.level(d))
        if done is not None:
            level_paths.append(done)
            last = None
            continue
        size, hit = last if last is not None else summarize(level_paths[-1])
        if size == 0 or (target is not None and hit):
            break
        frontier = levels.parquet(level_paths[-1]).select("source", F.col("hero_id").alias("src"))
        reached = levels.parquet(*level_paths).select("source", "hero_id")
        candidates = (
            frontier.join(stored_edges, "src")
            .groupBy("source", F.col("dst").alias("hero_id"))
            .agg(F.count(F.lit(1)).alias("in_edges"))
        )
        fresh = candidates.join(reached, ["source", "hero_id"], "left_anti").select(
            "source", "hero_id", F.lit(d).cast("int").alias("distance"), "in_edges"
        )
        path, n, hit = write_level(d, fresh)
        level_paths.append(path)
        last = (n, hit)
    return levels.parquet(*level_paths)


def _search_together(edges: DataFrame, sources: DataFrame, max_depth: int, state_dir: str | None) -> DataFrame:
    """``(source, hero_id, distance)``. Each source has a bit of its own in the rows of its
    ``team``; a level holds, for each vertex, the bits of the sources that first reach it there."""
    spark = edges.sparkSession
    root = state_dir or fresh_dir(spark, "bfs-together")
    asked = sources.select(F.col("source").cast("bigint").alias("source")).distinct()
    if state_dir:
        same_request(root, edges, "together", asked.agg(F.count("*"), F.bit_xor(F.xxhash64("source"))).first())

    def stored(name: str, schema: str, rows: Callable[[], DataFrame]) -> DataFrame:
        prefix = _join(root, name)
        return spark.read.schema(schema).parquet(committed(spark, prefix) or commit_parquet(rows(), prefix))

    place = F.row_number().over(Window.orderBy("source")) - 1
    bits_of = stored(
        "sources",
        "source bigint, team int, bit int",
        lambda: asked.select("source", place.alias("at")).selectExpr("source", "CAST(at DIV 63 AS INT) AS team", "CAST(at % 63 AS INT) AS bit"),
    )
    # Few edges repeat, so they are dealt out first: a task that drops repeats from what it has
    # read would keep almost all of it in memory.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").repartition(width, "src", "dst")
    links = stored("edges", EDGES_SCHEMA, lambda: dealt.distinct())
    schema = "team int, hero_id bigint, distance int, bits bigint"
    seed = bits_of.selectExpr("team", "source AS hero_id", "0 AS distance", "shiftleft(1L, bit) AS bits")
    levels = [stored("level=0", schema, lambda: seed)]
    while len(levels) <= max_depth and not levels[-1].isEmpty():
        found = levels[-1].withColumnRenamed("hero_id", "src").join(links, "src").select("team", F.col("dst").alias("hero_id"), "bits")
        known = reduce(DataFrame.unionByName, levels).select("team", "hero_id", F.col("bits").alias("old"))
        fresh = (
            found.unionByName(known, allowMissingColumns=True)
            .groupBy("team", "hero_id")
            .agg(F.coalesce(F.bit_or("bits"), F.lit(0)).alias("now"), F.coalesce(F.bit_or("old"), F.lit(0)).alias("old"))
            .select("team", "hero_id", F.lit(len(levels)).alias("distance"), F.expr("now & ~old").alias("bits"))
            .where("bits <> 0")
        )
        levels.append(stored(f"level={len(levels)}", schema, lambda rows=fresh: rows))
    reached = reduce(DataFrame.unionByName, levels)
    return reached.join(F.broadcast(bits_of), "team").where("getbit(bits, bit) = 1").select("source", "hero_id", "distance")


def bfs_distances(
    edges: DataFrame,
    source: int,
    max_depth: int = 10,
    state_dir: str | None = None,
    target: int | None = None,
) -> DataFrame:
    """``(hero_id, distance, in_edges)`` for one source; see ``multi_source_bfs``."""
    sources = edges.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("source"))
    levels = multi_source_bfs(edges, sources, max_depth, state_dir, target)
    return levels.select("hero_id", F.col("distance").cast("int").alias("distance"), "in_edges")


def bfs_expand(frontier: DataFrame, edges: DataFrame, distance: int) -> DataFrame:
    """One candidate ``(hero_id, distance)`` per edge leaving the frontier, repeats kept."""
    return frontier.select(F.col("hero_id").alias("src")).join(edges.where(F.col("dst").isNotNull()), "src").select(
        F.col("dst").alias("hero_id"), F.lit(distance).alias("distance")
    )


def bfs_merge(reached: DataFrame, candidates: DataFrame) -> DataFrame:
    """Reached set after a round: one row per vertex at its least distance."""
    return (
        reached.select("hero_id", "distance")
        .unionByName(candidates.select("hero_id", "distance"))
        .groupBy("hero_id")
        .agg(F.min("distance").cast("int").alias("distance"))
    )


def bfs_progress(levels: DataFrame, degrees: DataFrame) -> DataFrame:
    """Per level: vertices on it and edges they emit (their out-degrees summed)."""
    return (
        levels.select("hero_id", "distance")
        .join(degrees.select("hero_id", "degree"), "hero_id", "left")
        .groupBy("distance")
        .agg(F.count(F.lit(1)).alias("heroes"), F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("edges_out"))
        .orderBy("distance")
    )


def degrees_of_separation(
    edges: DataFrame,
    source: int,
    target: int,
    max_depth: int = 10,
    state_dir: str | None = None,
) -> DataFrame:
    """One row: whether ``target`` is reachable within ``max_depth``, its distance, and
    the number of edges into it from the level before (repeats counted).

    The search runs along the edges from the source and against them from the target, each
    time from the end whose last level is smaller, and stops at the first level that meets the
    other end's. So hubs half way are reached, but not the many vertices behind them. Every
    level is written to ``state_dir``, and a stopped search goes on after the last one.
    """
    spark = edges.sparkSession
    root = state_dir or fresh_dir(spark, "separation")
    if state_dir:
        same_request(root, edges, "both ends", source, target)
    prefix = SearchState(root).edges
    edges_path = committed(spark, prefix) or commit_parquet(
        edges.where(F.col("dst").isNotNull() & F.col("src").isNotNull()).select("src", "dst"), prefix
    )
    links = spark.read.schema(EDGES_SCHEMA).parquet(edges_path)
    steps = {
        "from": links.select(F.col("src").alias("at"), F.col("dst").alias("hero_id")),
        "to": links.select(F.col("dst").alias("at"), F.col("src").alias("hero_id")),
    }
    levels = {end: [spark.range(1).select(F.lit(v).cast("bigint").alias("hero_id"))] for end, v in (("from", source), ("to", target))}
    sizes = {"from": 1, "to": 1}
    distance, met = 0, source == target
    while not met and distance < max_depth and min(sizes.values()) > 0:
        end, other = sorted(sizes, key=sizes.get)
        distance += 1
        prefix = _join(root, f"{end}={len(levels[end])}")
        path = committed(spark, prefix)
        if path is None:
            frontier = levels[end][-1].withColumnRenamed("hero_id", "at")
            reached = reduce(DataFrame.unionByName, levels[end])
            path = commit_parquet(
                steps[end].join(frontier, "at").select("hero_id").distinct().join(reached, "hero_id", "left_anti"), prefix
            )
        levels[end].append(spark.read.schema("hero_id bigint").parquet(path))
        sizes[end] = levels[end][-1].count()
        met = not levels[end][-1].join(levels[other][-1], "hero_id", "left_semi").isEmpty()

    directions = 0
    if met and distance:
        if len(levels["to"]) == 1:
            last = levels["from"][-2]
        else:  # from where the ends meet, on to the vertices next to the target
            last = levels["from"][-1].join(levels["to"][-1], "hero_id", "left_semi")
            for level in reversed(levels["to"][1:-1]):
                onward = steps["from"].join(last.withColumnRenamed("hero_id", "at"), "at")
                last = level.join(onward, "hero_id", "left_semi")
        directions = links.where(F.col("dst") == target).join(last.withColumnRenamed("hero_id", "src"), "src").count()
    return spark.createDataFrame(
        [(source, target, met, distance if met else None, directions)],
        "source bigint, target bigint, found boolean, distance int, directions bigint",
    )


def shortest_chain(edges: DataFrame, source: int, target: int, max_depth: int = 10, state_dir: str | None = None) -> DataFrame:
    """``(step, hero_id)`` along a path from ``source`` to ``target`` with the fewest edges; of
    several such paths, the one with the smaller id where they first differ.

    The search runs backwards from the target, so every vertex that it reaches knows how
    far it is from there. From the source on, the chain then takes the smallest neighbour
    that is one edge nearer: one pass over the stored edges for each of at most
    ``max_depth`` steps. No rows if there is no path of up to ``max_depth`` edges.
    """
    spark = edges.sparkSession
    root = state_dir or fresh_dir(spark, "chain")
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    levels = bfs_distances(backwards, target, max_depth, root, target=source)
    start = levels.where(F.col("hero_id") == source).first()
    chain = [source] if start else []
    if start:
        links = spark.read.schema(EDGES_SCHEMA).parquet(committed(spark, SearchState(root).edges))
        for left in range(start["distance"] - 1, -1, -1):
            nearer = levels.where(F.col("distance") == left).select(F.col("hero_id").alias("src"))
            chain.append(links.where(F.col("dst") == chain[-1]).join(nearer, "src").agg(F.min("src")).first()[0])
    return spark.createDataFrame(list(enumerate(chain)), "step int, hero_id bigint")


# ------------------------------------------------------ connected components


def connected_components(
    edges: DataFrame, state_dir: str | None = None, max_key_rows: int = DEFAULT_KEY_SPLIT_ROWS
) -> DataFrame:
    """``(hero_id, component_id)``: each vertex labelled by the smallest id of its
    component, edges taken as undirected.

    Each round a vertex takes the least of its own label, its label's label, and the labels
    of its neighbours. Labels only decrease and stay inside the component, so they settle on
    the component's smallest id; as labels of labels are followed, a long path takes few
    rounds. Only vertices whose label fell in the round before offer it to their neighbours.

    Most vertices of a large component soon share a label, and a hub shares its id with many
    links. The rows of either are dealt over several tasks, ``max_key_rows`` to each.

    Every round's labels are written to ``state_dir``, and a rerun resumes from the last
    finished round.
    """
    spark = edges.sparkSession
    root = state_dir or fresh_dir(spark, "components")
    if state_dir:
        same_request(root, edges, "components by changed labels")

    def stored(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        prefix = _join(root, name)
        return spark.read.parquet(committed(spark, prefix) or commit_parquet(rows(), prefix))

    def both_ways() -> DataFrame:
        e = edges.where(F.col("src") != F.col("dst"))
        back = e.select(F.col("dst").alias("v"), F.col("src").alias("other"))
        return e.select(F.col("src").alias("v"), F.col("dst").alias("other")).unionByName(back).distinct()

    def own_labels() -> DataFrame:
        vertices = edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v")))
        return vertices.where(F.col("v").isNotNull()).distinct().select("v", F.col("v").alias("label"), F.lit(True).alias("fell"))

    def labels_prefix(i: int) -> str:
        return _join(root, f"labels={i}")

    links = stored("links", both_ways)
    hubs = stored("hubs", lambda: frequent_keys(links, "v", max_key_rows))
    stored("labels=0", own_labels)
    done = 0
    while committed(spark, labels_prefix(done + 1)) is not None:
        done += 1
    labels = spark.read.parquet(committed(spark, labels_prefix(done)))
    last = labels.agg(F.count_if("fell").alias("changed"), F.count("v").alias("vertices")).first()
    changed, has_hubs = last["changed"], not hubs.isEmpty()
    while changed:
        fallen = labels.where("fell").select("v", "label")
        met = join_frequent(links, fallen, "v", hubs) if has_hubs else links.join(fallen, "v")
        offers = met.select(F.col("other").alias("v"), "label")
        # A label that labels itself leads no further.
        led = labels.where(F.col("v") != F.col("label")).select("v", "label")
        onward = led.select(F.col("v").alias("label"), F.col("label").alias("next"))
        if last["vertices"] > max_key_rows:
            followed = join_frequent(led, onward, "label", durable(frequent_keys(led, "label", max_key_rows)))
        else:  # too few rows for any label to be frequent
            followed = led.join(onward, "label")
        jumps = followed.select("v", F.col("next").alias("label"))
        after = (
            labels.select("v", "label", F.col("label").alias("before"))
            .unionByName(offers.unionByName(jumps), allowMissingColumns=True)
            .groupBy("v")
            .agg(F.min("label").alias("label"), F.max("before").alias("before"))
            .select("v", "label", (F.col("label") < F.col("before")).alias("fell"))
        )
        # The number of changed labels comes from the write job itself.
        done += 1
        seen = Observation(f"components-{done}")
        labels = spark.read.parquet(commit_parquet(after.observe(seen, F.count_if("fell").alias("changed")), labels_prefix(done)))
        changed = seen.get["changed"]
    return labels.select(F.col("v").alias("hero_id"), F.col("label").alias("component_id"))
