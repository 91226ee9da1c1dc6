import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tillroll.llm.filter_audit import TextTrie, failed_filters, filter_interactions

DOCUMENT = "doc_id long, lang string, text string, failed int, n string"
LABEL = "doc_id long, quality int, toxic int"


def failed_of(text, copy):
    """The filters that a text fails, found the plain way."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy,
    }
    return "".join(k for k, v in fails.items() if v)


def expected(rows, labels):
    least = {}
    for i, _, text in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    docs = [(lang or "", failed_of(text or "", i is not None and least[text or ""] < i), i) for i, lang, text in rows]
    counts, removed_by = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                here = [(f, i, not set(f) & set(order[: step - 1])) for p, f, i in docs if p == part]
                removed = [i for f, i, there in here if there and letter in f]
                redundant = sum(letter in f and not there for f, _, there in here)
                kept = sum(there and letter not in f for f, _, there in here)
                alone = sum(f == letter for f, _, _ in here)
                lost = [sum(i in marked for i in removed) for marked in (good, toxic)]
                counts[part, order, step] = (kept, len(removed), redundant, alone, *lost)
                removed_by[part, letter] += len(removed)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in counts.items()}


@pytest.mark.parametrize("limits", [{}, {"most_bytes": 3000, "read_bytes": 500}])
def test_counts_equal_those_of_every_document_and_order(spark, limits):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    start = " ".join(rng.choices(vocabulary, k=30))
    texts = [f"{start} {' '.join(rng.choices(vocabulary[: rng.choice((60, 400))], k=rng.choice((5, 120))))}" for _ in range(12)]
    texts += [None, "", "", " \n", "ABC", "a|b", start, start[:16], texts[0] + "x", "\x85  ", "long " * 50_000]
    rows = [(i, rng.choice(("en", "de", None, "")), t) for i, t in enumerate(texts + texts[:8] + [texts[0]] * 20)]
    rows += [(None, "en", texts[0]), (None, "en", "only here"), (0, "fr", texts[0]), (0, "fr", texts[0]), (5, "en", texts[0])]
    labels = [(0, 1, 0), (0, 1, 1), (2, 0, 1), (3, None, None), (None, 1, 1), (14, 1, 0), (30, 1, 1)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], DOCUMENT).repartition(3)
    found = filter_interactions(docs, spark.createDataFrame(labels, LABEL), **limits).collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found} == expected(rows, labels)
    assert len({(r[0], r[1], r[2]) for r in found}) == len(found)


def test_an_empty_table_has_no_counts(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    assert failed_filters(docs).count() == 0
    assert filter_interactions(docs, spark.createDataFrame([], LABEL)).count() == 0


def test_a_trie_returns_its_texts():
    rng = random.Random(1)
    texts = {bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(200)}
    trie = TextTrie()
    for i, text in enumerate(sorted(texts, key=hash)):
        assert list(trie.add(text, i, "en", 1, 0)) == []
    assert {text for text, _ in trie.firsts()} == texts
    assert all(node is trie.end(text) for text, node in trie.firsts())
