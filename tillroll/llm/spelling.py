"""Spelling variants: words one typing slip apart, grouped under their commonest spelling.

Two words one inserted, deleted or replaced letter apart have nearly the same letters.  A word
is taken as a set of numbered letters (its first e, its second e, ...), a binary vector.  A
replaced letter moves it by two places, an added one by one.  The places are dealt to a few
parts.  As each difference touches one part, some choice of the remaining parts is equal in both
words.  Every such choice is hashed to a signature, equal signatures are joined, and the edit
distance decides.  Nothing within one slip is missed.

A slip also leaves either the front or the back half of a word as it was, so that half is part
of the signature.  That keeps groups of equal signatures small where many words are built from
the same letters.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Letters of a word: Latin letters with and without marks.
LETTER_RUN = r"[A-Za-zÀ-ÿ]{%d,}+"
FEWEST_LETTERS = 7
FEWEST_PLACES = 2
#: How many times as common as a word its proper form is at least.
COMMONER = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(docs: DataFrame, letters: int = FEWEST_LETTERS) -> DataFrame:
    """``(doc_id, word)`` for every place of a word of ``letters`` letters or more, with A-Z in
    lower case.  Null and empty texts have none."""
    found = F.regexp_extract_all("text", F.lit(LETTER_RUN % letters), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _numbered_letters(word: Column) -> Column:
    """The letters of ``word`` in order, each with its number among equal ones."""
    ordered = F.array_sort(F.split(word, ""))
    return F.transform(ordered, lambda letter, i: F.concat(letter, (i + 1 - F.array_position(ordered, letter)).cast("string")))


def _signatures(parts: int, differences: int, length: Column, halves: list[Column]) -> Column:
    """Signatures of a word with column ``letters``: one for each choice of ``parts - differences``
    parts and each half."""
    keys = []
    for kept in combinations(range(parts), parts - differences):
        chosen = F.filter("letters", lambda x: F.pmod(F.xxhash64(x), F.lit(parts)).isin(*kept))
        keys += [F.xxhash64(F.lit(side), length, half, F.array_join(chosen, "")) for side, half in enumerate(halves)]
    return F.explode(F.array(*keys)).alias("signature")


def _halves(length: Column) -> list[Column]:
    """The front and back half of ``word`` once it has ``length`` letters."""
    front = F.floor(length / 2).cast("int")
    back = length - front
    return [F.col("word").substr(F.lit(1), front), F.col("word").substr(F.length("word") - back + 1, back)]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other)``, both ways round, for all words that are one inserted, deleted or
    replaced letter apart.  ``words`` has distinct values in ``word``, of two letters or more."""
    lettered = materialize(words.select("word", F.length("word").alias("size"), _numbered_letters(F.col("word")).alias("letters")))

    def signed(parts: int, differences: int, length: Column) -> DataFrame:
        return lettered.select("word", _signatures(parts, differences, length, _halves(length)))

    size = F.col("size")
    same_size = signed(3, 2, size)
    longer = signed(2, 1, size - 1)
    shorter = signed(2, 1, size)
    apart = F.levenshtein("word", "other", 1) == 1
    replaced = same_size.join(same_size.withColumnRenamed("word", "other"), "signature").where((F.col("word") < F.col("other")) & apart)
    added = shorter.join(longer.withColumnRenamed("word", "other"), "signature").where(apart)
    pairs = materialize(replaced.select("word", "other").union(added.select("word", "other")).distinct())
    return pairs.union(pairs.select("other", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms that starts at a word ends.

    Every step doubles the length of the chain that is followed.  Forms are ever commoner, so
    chains are short and have no rings.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(places: DataFrame, letters: int = FEWEST_LETTERS, fewest: int = FEWEST_PLACES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word in ``places``.

    ``places`` has a row with ``word`` for every place where a word stands.  ``n`` counts them;
    words of fewer than ``letters`` letters or ``fewest`` places, and null ones, are left out.
    ``n_near`` counts the words one slip away.  ``form`` is the commonest of them (of equally
    common ones the first in code-point order) if it is ``COMMONER`` times as common as the
    word, else null; ``form_n`` is its count.  ``root`` is the last of the chain of forms, the
    word itself without one.
    """
    long = places.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(long.where(F.col("n") >= fewest))
    others = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = words.join(others.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "word", "left")
    common = -F.col("best.rank") >= COMMONER * F.col("n")
    formed = materialize(
        near.select(
            "word",
            F.when(common, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        )
    )
    rooted = formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
