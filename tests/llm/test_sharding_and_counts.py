import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm.sharding import assign_shards
from tillroll.llm.token_counts import WORD, PieceAutomaton, byte_pieces, count_pieces


def test_shards_are_even_and_move_few_rows(documents):
    texts = [f"text {i}" for i in range(1000)]
    before, after = (assign_shards(documents(texts), n).collect() for n in (7, 8))
    sizes = Counter(r.shard for r in before)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, size in sizes.items():
        assert sorted(r.slot for r in before if r.shard == shard) == list(range(size))
    moved = dict((r.doc_id, r.shard) for r in before).items() - dict((r.doc_id, r.shard) for r in after).items()
    assert len(moved) < 0.35 * len(texts)


def test_repeated_and_null_rows_all_get_a_slot(documents):
    rows = assign_shards(documents(["a", "a", None, "", "b"] * 20, [1, 1, None, None, 2] * 20), 3).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 100
    assert assign_shards(documents([]), 3).count() == 0


def greedy(word, pieces):
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


def test_automaton_counts_greedy_pieces():
    rng = random.Random(2)
    for _ in range(500):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 9))}
        automaton = PieceAutomaton(sorted(pieces))
        for _ in range(10):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert automaton.count(word) == greedy(word, pieces)


def test_counts_of_odd_texts(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = byte_pieces(file.read())
    texts = [None, "", "the the", "naïve 日本 😀 12!?", "x" * 50_000]
    docs = documents(texts)
    found = {r.doc_id: r.c for r in docs.select("doc_id", count_pieces(F.col("text"), pieces, docs).alias("c")).collect()}
    assert [found[i].n_words for i in range(5)] == [len(WORD.findall(t or "")) for t in texts]
    assert [found[i].n_tokens for i in range(3)] == [0, 0, 2]
