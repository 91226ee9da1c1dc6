import random

import numpy as np

from tillroll.llm.decontamination import RADIUS, SizedItems, find_leaks, without_leaks


def test_copies_are_found_and_clean_text_is_left_alone(spark, documents):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    item = rng.choices(words, k=50)
    edited = [*item[:3], "other", *item[4:]]
    broken = ["x" if k % 9 == 4 else w for k, w in enumerate(item)]
    around = [rng.choices(words, k=k) for k in (0, 40, 400, 20_000)]
    texts = [" ".join([*a, *copy, *a]) for a in around for copy in (item, edited)]
    clean = [" ".join([*around[1], *broken]), " ".join(around[3]), None, "", "w2", ", ".join(item[:20])]
    benchmark = spark.createDataFrame([(1, " ".join(item).upper()), (1, " ".join(item).upper()), (2, None), (None, "w1 w2"), (3, "w1")], "item_id long, text string")
    docs = documents([*texts, *clean])
    found = find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in range(len(texts))]
    assert all(r.similarity == 1.0 for r in found if r.doc_id % 2 == 0)
    assert {r.doc_id: r.start for r in found}[4] == 400
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(texts), len(texts) + len(clean)))
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_where_they_are_the_whole_text(spark, documents):
    benchmark = spark.createDataFrame([(1, "What now?"), (2, "one two three four five"), (3, "!")], "item_id long, text string")
    docs = documents(["what now", "and what now", "so: one two three four five.", "one two three four", "!", None])
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(0, 1), (2, 2)]
    assert find_leaks(documents([]), benchmark).count() == 0


def test_index_finds_exactly_the_fingerprints_within_its_radius():
    rng = np.random.default_rng(4)
    items = SizedItems(30, [(k, rng.integers(0, 2**63, 30).astype(np.uint64)) for k in range(300)])
    flips = np.zeros((600, 64), np.uint8)
    for row, bits in enumerate(rng.integers(0, 2 * RADIUS, 600)):
        flips[row, rng.permutation(64)[:bits]] = 1
    prints = items.prints[rng.integers(0, 300, 600)] ^ np.packbits(flips, axis=1)
    apart = np.bitwise_count(prints[:, None] ^ items.prints).sum(axis=2)
    found = set(zip(*(side.tolist() for side in items.within_radius(prints)), strict=True))
    assert found == set(zip(*(side.tolist() for side in np.nonzero(apart <= RADIUS)), strict=True))
    assert len(found) > 200
