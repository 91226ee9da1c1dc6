import random

import numpy as np

from tillroll.llm.near_duplicates import SIMILARITY, ShingleSets, first_of_each_class, near_duplicate_classes, parities
from tillroll.operators.components import connected_components


def made_up(rng, words):
    return [f"w{rng.randrange(100_000)}" for _ in range(words)]


def brute_force_classes(texts):
    """Smallest row number of each text's class, from comparing all pairs."""
    sets = ShingleSets()
    known = [(p, set(u.tolist())) for p, u in map(sets.of, texts)]
    group = list(range(len(texts)))
    for b, (print_b, units_b) in enumerate(known):
        for a, (print_a, units_a) in enumerate(known[:b]):
            shared = len(units_a & units_b)
            if print_a == print_b or (shared and shared >= SIMILARITY * len(units_a | units_b)):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def edited(rng, words, edits):
    copy = list(words)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = f"e{rng.randrange(100_000)}"
    return copy


def test_classes_equal_brute_force(documents):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        base = made_up(rng, rng.choice([30, 80, 400]))
        texts += [" ".join(edited(rng, base, edits * len(base) // 80)) for edits in range(rng.randrange(1, 6))]
    texts += ["same words again"] * 4 + ["Same, words again!", "", None, "!!!", "???", "!!!"]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert found == brute_force_classes(texts)


def test_pairs_are_found_among_many_texts_that_are_nearly_similar(documents):
    rng = random.Random(6)
    base = made_up(rng, 300)
    variants = [edited(rng, base, 5) for _ in range(60)]
    texts = [" ".join(v) for v in variants] + [" ".join(edited(rng, v, 1)) for v in variants]
    expected = brute_force_classes(texts)
    assert 30 < len(set(expected.values())) <= 60
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert found == expected


def crowd_with_partners(rng, count):
    """Made-up texts: ``count`` that are too far apart to be copies of each other, and for each
    one that is barely its copy."""
    base = made_up(rng, 300)
    variants = [edited(rng, base, 4) for _ in range(count)]
    return [" ".join(v) for v in variants] + [" ".join(edited(rng, v, 6)) for v in variants]


def test_no_partner_is_lost_in_a_crowd_of_texts_that_are_nearly_similar(documents):
    texts = crowd_with_partners(random.Random(8), 200)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert found == brute_force_classes(texts)


def test_one_text_of_each_pair_stays_of_a_crowd(documents):
    texts = crowd_with_partners(random.Random(10), 150)
    kept = {r.doc_id for r in first_of_each_class(documents(texts)).select("doc_id").collect()}
    assert kept == set(brute_force_classes(texts).values())


def test_texts_differ_in_at_least_as_many_units_as_parities():
    rng = random.Random(9)
    sets = ShingleSets()
    for length in (3, 40, 900, 5000):
        words = made_up(rng, length)
        a, b = (sets.of(" ".join(w))[1] for w in (words, edited(rng, words, length // 20)))
        cells = np.bitwise_count((parities(a) ^ parities(b)).view(np.uint64)).sum()
        assert cells <= len(set(a.tolist()) ^ set(b.tolist()))
        assert (cells > 0) == (set(a.tolist()) != set(b.tolist()))


def test_one_row_of_each_class_stays(documents):
    docs = documents(["a b c d e f"] * 3 + [None, "x y z", "x y z"], [7, 7, None, None, 3, 4])
    kept = first_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.where("text IS NOT NULL").collect()) == [
        (False, 3, "x y z"),
        (False, 7, "a b c d e f"),
    ]
    assert kept.count() == 3
    assert near_duplicate_classes(documents([])).count() == 0


def test_links_are_worked_out_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    links = spark.range(1, 100).selectExpr("id AS a", "id - id % 10 AS b").mapInArrow(counted, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: n - n % 10 for n in range(100)}
    assert read.value == 99
