"""Groups of spelling variants, from sorted rotations of words.

A word with an end mark can be rotated so that any of its characters comes last. Words that differ
in that one character then begin alike, and a word that lacks it is that beginning. Sorted by their
beginnings, the rotations of all words bring such neighbours together: no word is ever compared
with all others. A beginning has one rotation for each character of the alphabet at most, so no
group grows with the data. A scan over each group finds the most frequent neighbour of each word,
without listing pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import saved

# Latin letters, accents included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A variant is replaced by a neighbour that occurs this many times as often.
TIMES = 2
_END = "$"


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of letters occurs in the texts, as ``word`` and ``n``; case of A-Z is ignored."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n"))


def neighbours(counts: DataFrame) -> DataFrame:
    """For each word that has neighbours: their number ``n_near``, and the most frequent one as ``best`` (n, word).

    Neighbours differ by one inserted, deleted or replaced character. Of equally frequent ones, the
    first in the order of code points is the best.
    """
    size = F.length("word")
    last = counts.select("word", "n", F.explode(F.sequence(F.lit(1), size)).alias("at")).select(
        "word", "n", F.concat(F.expr("substring(word, at + 1)"), F.lit(_END), F.expr("left(word, at - 1)")).alias("start"),
        F.lit(False).alias("whole"),
        # Of equal characters in a row, only the first counts as the one that another word lacks.
        F.expr("at = 1 or substring(word, at, 1) != substring(word, at - 1, 1)").alias("extra"))
    whole = counts.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at")).select(
        "word", "n", F.concat(F.expr("substring(word, at + 1)"), F.lit(_END), F.expr("left(word, at)")).alias("start"),
        F.lit(True).alias("whole"), F.lit(False).alias("extra"))

    group = Window.partitionBy("start").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct("n", "word")
    scanned = last.union(whole).select(
        "word", "whole", "extra", F.count("*").over(group).alias("members"),
        F.count_if("whole").over(group).alias("shorter"), F.count_if("extra").over(group).alias("longer"),
        F.first(own).over(group).alias("first"), F.nth_value(own, 2).over(group).alias("second"),
    ).where("members > 1")
    near = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("members") - F.col("shorter") - 1 + F.when(F.col("extra"), F.col("shorter")).otherwise(0))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.select("word", near.alias("near"), other.alias("other")).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other.n")).alias("minus_n"), F.col("other.word").alias("word"))).alias("best")
    ).select("word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, as ``root``.

    Each round doubles the number of steps taken. Forms get more frequent by ``TIMES`` with every
    step, so a chain has few of them, and no form leads back.
    """
    at = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = saved(at.select("word", "root").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if at.where("moved").isEmpty():
            return at.select("word", "root")


def variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of ``docs`` (text), each with the spelling it is a variant of.

    Returns ``word``, its ``form`` (the most frequent neighbour, if that is at least ``TIMES`` times
    as frequent, else null), ``root`` (the last of the forms that follow each other, or the word
    itself), ``n``, ``n_near`` and ``form_n``. Words of fewer letters or occurrences are left out.
    Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    counts = saved(word_counts(docs.select("text")).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    form = F.when(F.col("best.n") >= TIMES * F.col("n"), F.col("best"))
    found = saved(counts.join(neighbours(counts), "word", "left").select(
        "word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form["n"].alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
