"""Quality rules for documents: fixed limits, and outliers among documents of their kind.

Each document is reduced to counts of its words, symbols and repeats. Within each language
and source, the usual values and their spread come from a minimum-covariance-determinant
estimate: means and covariances of the most central part of the documents, found by
keeping those closest to the last estimate and estimating again. A document whose vector
lies far from the centre, by Mahalanobis distance, is rejected. Junk can't shift the
estimate as long as it is the smaller part of a source.

All of it is built from column expressions. Groups are reduced to sums and sketches in
each task, so a source that holds a third of all rows is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.common import documents, matching, stored
from emberline.operators.relational import bounded_broadcast

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
#: Share of a group's documents that its estimate rests on.
CENTRAL_SHARE = 0.75
STEPS = 3
#: Squared Mahalanobis distance from which on a document is rejected. Texts are no normal
#: distribution, so this lies well beyond the usual quantiles for four dimensions.
MAX_DISTANCE = 35.0
#: Least standard deviation of each feature: smaller differences are no reason to reject.
#: Those of repeats let a heading that a short text has twice pass.
FLOORS = {"word_length": 0.1, "symbols": 0.1, "dup_lines": 0.15, "repeats": 0.15}
#: Documents of a group that weigh as much as what is known of all documents together.
COMMON_DOCUMENTS = 50

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where it is used within a lambda."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, size: int) -> Column:
    """Number of words covered by windows of ``size`` words that a text has more than once."""

    def covered(hashes: Column) -> Column:
        return _let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), among)

    def among(ordered: Column) -> Column:
        def twice(s: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(ordered, k - 1)["h"] == s["h"])
            after = F.get(ordered, k + 1)["h"] == s["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return _let(F.array_sort(F.transform(F.filter(ordered, twice), lambda s: s["i"])), length)

    def length(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(places, k + 1) - p, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    some = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > size, some).otherwise(0)


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts of every whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w, WINDOW_WORDS).alias("n_repeat_words")))
    dup_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    found = docs.select(
        *keep,
        counts.alias("words"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        dup_lines.alias("lines"),
    )
    return found.select(
        *keep,
        F.col("words.n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.dup").cast("long").alias("n_dup_lines"),
        F.col("words.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("lines.n").cast("long").alias("n_lines"),
    )


def _features() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars") / n, F.lit(1.0))),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / n),
    }


_PAIRS = [(i, j) for i in range(len(FLOORS)) for j in range(i + 1)]


def _moments(rows: DataFrame) -> DataFrame:
    """For each ``kind``: ``n`` documents, means ``m0..`` and the lower triangle ``c00, c10, ..`` of
    the covariances, with the features' floors added to their variances."""
    names = list(FLOORS)
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(names)]
    products = [F.avg(F.col(names[i]) * F.col(names[j])).alias(f"p{i}{j}") for i, j in _PAIRS]
    found = rows.groupBy("kind").agg(F.count("*").alias("n"), *means, *products)
    covariances = []
    for i, j in _PAIRS:
        value = F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        covariances.append((F.greatest(value, F.lit(0.0)) + FLOORS[names[i]] ** 2 if i == j else value).alias(f"c{i}{j}"))
    return found.select("kind", "n", *[f"m{i}" for i in range(len(names))], *covariances)


def _factored(estimates: DataFrame) -> DataFrame:
    """``kind, m0..`` and the Cholesky factor ``l00, l10, ..`` of the covariances."""
    floors = list(FLOORS.values())
    found = estimates
    for i, j in _PAIRS:  # column by column within each row of the triangle
        value = F.col(f"c{i}{j}")
        for k in range(j):
            value -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        # Without rounding, no variance would fall below its floor.
        found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(floors[i] ** 2))) if i == j else value / F.col(f"l{j}{j}"))
    return found.select("kind", *[f"m{i}" for i in range(len(floors))], *[f"l{i}{j}" for i, j in _PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(FLOORS):
        value = F.col(name) - F.col(f"m{i}")
        for k, z in enumerate(solved):
            value -= F.col(f"l{i}{k}") * z
        solved.append(value / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def central_estimates(rows: DataFrame, share: float = CENTRAL_SHARE) -> DataFrame:
    """Estimates, as of ``_moments``, from the most central ``share`` of the documents of each
    ``kind``. Estimates are few, so rows stay where they are and each task gets them all."""
    names = list(FLOORS)
    middle = rows.groupBy("kind").agg(
        *[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(names)],
        *[(F.percentile_approx(x, 0.75, 1000) - F.percentile_approx(x, 0.25, 1000)).alias(f"q{i}") for i, x in enumerate(names)],
    )
    spreads = {(i, i): F.greatest(F.col(f"q{i}") / 1.349, F.lit(floor)) for i, floor in enumerate(FLOORS.values())}
    factors = [spreads.get(pair, F.lit(0.0)).alias("l{}{}".format(*pair)) for pair in _PAIRS]
    factored = stored(middle.select("kind", *[f"m{i}" for i in range(len(names))], *factors), "centre")
    for _ in range(STEPS):
        near = rows.join(bounded_broadcast(factored), "kind").select("kind", *names, _distance().alias("distance"))
        limits = stored(near.groupBy("kind").agg(F.percentile_approx("distance", share, 1000).alias("limit")), "limits")
        estimates = stored(_moments(near.join(bounded_broadcast(limits), "kind").where("distance <= limit")), "centre")
        factored = _factored(estimates)
    return estimates


def _blended(estimates: DataFrame) -> DataFrame:
    """Each kind's estimate drawn towards that of all documents (kind ``''``), the more so the
    fewer documents it rests on."""
    columns = [c for c in estimates.columns if c not in ("kind", "n")]
    common = estimates.where("kind = ''").first()
    if common is None:
        return estimates
    own = F.col("n") / (F.col("n") + COMMON_DOCUMENTS)
    return estimates.select("kind", *[(own * F.col(c) + (1 - own) * common[c]).alias(c) for c in columns])


def judged(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30 in 100 of them in windows of 8
    words that the text repeats. Such documents are rejected and left out of the
    estimates. Null languages and sources form groups of their own. A group's estimate is
    blended with that of all documents, which weighs as much as 50 documents. An empty table
    gives no rows. The columns ``keep`` of ``docs`` follow.
    """
    kind = F.to_json(F.struct("lang", "source")).alias("kind")
    counts = stored(text_counts(docs.select("doc_id", "text", kind, *keep), ["doc_id", "kind", *keep]), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = counts.withColumns({**_features(), "base_failed": failed})
    both = F.explode(F.array("kind", F.lit(""))).alias("kind")
    estimates = central_estimates(rows.where(~F.col("base_failed")).select(both, *FLOORS))
    known = stored(_factored(_blended(estimates)), "estimates")
    far = F.coalesce(_distance() > MAX_DISTANCE, F.lit(False))
    return rows.join(bounded_broadcast(known), "kind", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"),
        _distance().alias("distance"),
        *keep,
    )


def drop_poor(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    texts = docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("key"))
    return matching(docs, F.xxhash64(docs["text"]), judged(texts, ["key"]).where(~F.col("kept")), "left_anti")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    return judged(documents(spark, folder))
