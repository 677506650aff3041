"""Spelling variants: words that differ by one inserted, deleted or replaced character.

A word of ``m`` characters, closed by a terminator, has ``m + 1`` rotations. In the sorted
list of all rotations, those that agree in all but their last character stand together:
their words differ by one replaced character. Right before them stands the rotation that
lacks this character altogether: its word is one deletion away. So each character of a
word puts it in one group with all of its neighbours at that place, and a group holds no
more words than there are characters.

Spark sorts the rotations by their common part and scans each group once; a word takes
from it the number of its neighbours and the most frequent one, never a list of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.common import stored

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
#: A word's form occurs at least so many times as often as the word.
FORM_RATIO = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TERMINATOR = "$"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters in every whole text, A-Z in lower case. A null
    text has none."""
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(LETTER_RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", _UPPER, _LOWER).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Each word under the common part of every group that it belongs to (``shared``).

    ``skips`` is true where the word has one character more than the common part. Within a
    run of equal characters it is all the same which one is missing: ``leads`` is true for
    the first, so that a word and its shorter neighbour meet only once.
    """
    word, size = F.col("word"), F.length("word")

    def turned(at: Column, resume: Column) -> Column:
        return F.concat(F.substr(word, resume + 1), F.lit(_TERMINATOR), F.substr(word, F.lit(1), at))

    def skipping(i: Column) -> Column:
        again = (i > 0) & (F.substr(word, i, F.lit(1)) == F.substr(word, i + 1, F.lit(1)))
        return F.struct(turned(i, i + 1).alias("shared"), F.lit(True).alias("skips"), (~again).alias("leads"))

    def whole(i: Column) -> Column:
        return F.struct(turned(i, i).alias("shared"), F.lit(False).alias("skips"), F.lit(False).alias("leads"))

    places = F.concat(F.transform(F.sequence(F.lit(0), size - 1), skipping), F.transform(F.sequence(F.lit(0), size), whole))
    return words.select("word", "n", F.explode(places).alias("at")).select("word", "n", "at.*")


def near_words(words: DataFrame) -> DataFrame:
    """For distinct, non-empty words (``word, n``): ``word, n, n_near`` and ``best``, the most
    frequent near word as ``rarity`` (its count below zero) and ``word``; of equally frequent ones the smallest."""
    group = Window.partitionBy("shared").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct((-F.col("n")).alias("rarity"), F.col("word").alias("word"))
    longer, leading = F.when(F.col("skips"), own), F.when(F.col("leads"), own)
    scanned = _rotations(words).select(
        "word",
        "n",
        "skips",
        "leads",
        F.count(longer).over(group).alias("n_longer"),
        F.count(leading).over(group).alias("n_leading"),
        F.nth_value(longer, 1, True).over(group).alias("first"),
        F.nth_value(longer, 2, True).over(group).alias("second"),
        F.nth_value(leading, 1, True).over(group).alias("first_leading"),
        F.min(F.when(~F.col("skips"), own)).over(group).alias("shorter"),
    )
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(F.col("leads"), F.col("shorter"))
    near = F.when(F.col("skips"), F.col("n_longer") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("n_leading"))
    best = F.when(F.col("skips"), F.least(other, shorter)).otherwise(F.col("first_leading"))
    return scanned.select("word", "n", near.alias("near"), best.alias("best")).groupBy("word", "n").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word`` with a ``form``: the end of its chain of forms. Each
    round doubles the steps that a root lies ahead; counts at least double with each step, so
    a few rounds suffice."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(
    occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = FORM_RATIO
) -> DataFrame:
    """One row per distinct ``word`` of ``occurrences`` (one row each time that it occurs) with
    at least ``min_chars`` characters and ``min_count`` occurrences: ``word, form, root, n,
    n_near, form_n``.

    ``form`` is the word's most frequent near word (the smallest, if several are) if it is
    at least ``ratio`` times as frequent, and ``root`` the last of the forms that follow
    from there; a word without form is its own root. Null words don't count, and words must
    not hold a dollar sign. An empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    counted = occurrences.where(F.length("word") >= max(1, min_chars)).groupBy("word").agg(F.count("*").alias("n"))
    near = near_words(stored(counted.where(F.col("n") >= min_count), "word-counts"))
    form_n = -F.col("best.rarity")
    is_form = form_n >= ratio * F.col("n")
    found = stored(
        near.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near", F.when(is_form, form_n).alias("form_n")),
        "near-words",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
