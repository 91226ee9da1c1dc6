import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm.spelling import long_words, spelling_variants


def slips(word, letters):
    """All texts that are one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
    return (found | {a + x + b[1:] for a, b in cuts if b for x in letters}) - {word}


def expected(places, fewest, shortest):
    n = {w: m for w, m in Counter(places).items() if m >= fewest and len(w) >= shortest}
    near = {w: slips(w, set("".join(n))) & n.keys() for w in n}
    form = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_those_of_trying_every_slip(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé", k=rng.choice((7, 8)))) for _ in range(250)} | {"short", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaaaaaé"}
    places = [w for w in sorted(words) for _ in range(rng.choice((1, 2, 3, 25, 300)))] + ["aaaaaaaaa"] * 3000
    table = spark.createDataFrame([(w,) for w in [*places, None, ""]], "word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    want = expected(places, 2, 7)
    assert found == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_words_are_whole_runs_of_latin_letters(documents):
    texts = ["Straßenbahn, ÉCOLIERS x-abcdefg1hijklmn", None, "", "short", "a" * 300_000, "пример ÀÉÎÕÜÝß"]
    found = long_words(documents(texts)).select("doc_id", F.col("word")).collect()
    want = [(0, "straßenbahn"), (0, "Écoliers"), (0, "abcdefg"), (0, "hijklmn"), (4, "a" * 300_000), (5, "ÀÉÎÕÜÝß")]
    assert sorted(map(tuple, found)) == sorted(want)


def test_an_empty_table_has_no_words(documents):
    assert spelling_variants(long_words(documents([]))).count() == 0
