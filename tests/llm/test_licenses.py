import random

from tillroll.llm.licenses import CONTAINMENT, TEMPLATES, find_licenses, words_of

#: Made-up license wording.
OWN = [("own", "one two three four five six seven eight nine ten"), ("short", "red green red blue")]


def blocks_of(text, templates):
    """All blocks that hold enough words of a template, found by comparing each with each."""
    words, found = words_of(text), []
    for label, wording in templates:
        sought = words_of(wording)
        for start in range(0, max(len(words), 1), len(sought)):
            run = words[start : start + 2 * len(sought)]
            share = len(set(sought) & set(run)) / len(set(sought))
            if share >= CONTAINMENT:
                found.append((label, start, len(run), share))
    return sorted(found)


def test_blocks_equal_those_of_comparing_each_with_each(documents):
    rng = random.Random(5)
    known = [w.decode() for _, t in OWN for w in words_of(t)]
    texts = [" ".join(rng.choices([*known, "other"], k=rng.choice((3, 12, 60)))) for _ in range(150)]
    texts += ["One, two; three four five six seven eight NINE.", OWN[1][1], "x " * 100_000 + OWN[0][1], None, "", "Ä ä"]
    found = {r.doc_id: r for r in find_licenses(documents(texts), OWN).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(n) for n in found[i].notices] == blocks_of(text, OWN)
        assert found[i].n_words == len(words_of(text))
    assert sum(bool(r.notices) for r in found.values()) > 20


def test_phrases_are_found_at_every_place(documents):
    texts = ["CC BY, cc by cc-by", "xcc by", "All rights\nreserved; all rights reserved", "cc cc by", None]
    found = sorted(find_licenses(documents(texts)).collect())
    assert [[tuple(p) for p in r.phrases] for r in found] == [
        [("cc-by", 0), ("cc-by", 2), ("cc-by", 4)],
        [],
        [("reserved", 0), ("reserved", 3)],
        [("cc-by", 1)],
        [],
    ]


def test_usual_notices_are_told_apart(documents):
    notices = ["Licensed under CC BY-NC 4.0.", "Licensed under the GNU Lesser General Public License", "licensed under oath"]
    found = sorted(find_licenses(documents([f"Some text. {n}" for n in notices])).collect())
    assert [{n.label for n in r.notices} for r in found] == [{"cc-by-nc"}, {"lgpl"}, set()]
    for label, wording in TEMPLATES:
        assert label in {b[0] for b in blocks_of(wording, TEMPLATES)}


def test_repeated_rows_and_empty_tables(documents):
    assert [len(r.notices) for r in find_licenses(documents([OWN[1][1]] * 2, [4, 4]), OWN).collect()] == [1, 1]
    assert find_licenses(documents([]), OWN).count() == 0
