import itertools

from tillroll.llm.toxicity import LexiconAutomaton, TermCounter, fit_toxicity_model, learn_lexicon, quotation, toxicity_score


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at + 1 :] == b[at:] or a[at:] == b[at + 1 :]


def test_automaton_equals_edit_distance():
    terms = ["abcab", "bbbbb", "cab"]
    automaton = LexiconAutomaton(terms)
    for size in range(1, 7):
        for letters in itertools.product("abc", repeat=size):
            word = "".join(letters)
            close = any(len(t) >= 5 and one_edit_apart(word, t) for t in terms)
            assert automaton.match(word) == (2 if word in terms else int(close)), word


def test_stems_match_all_words_that_begin_with_them():
    automaton = LexiconAutomaton(["rude*"])
    assert [automaton.match(w) for w in ("rude", "rudest", "rud", "crude")] == [2, 2, 0, 0]


def test_quotations_are_told_from_abuse():
    said = 'he said "you fool" to them'
    assert quotation(said, said.index("fool"), said.index("fool") + 4) == 1.0
    assert quotation("you fool", 4, 8) == 0.0


def test_rare_terms_are_learned_however_many_toxic_texts_there_are(spark):
    """Made-up insults, each in a few texts of many, and one that is only in copies of a text."""
    insults = [a + b for a in ("zor", "qui", "vax", "jup", "kel", "wim") for b in ("bag", "dop", "fex", "gul", "nit")]
    toxic = [f"they w{k} {term} here {k}" for term in insults for k in range(10)]
    copied = " ".join(f"c{k} onlycopied" for k in range(20))
    rows = [(i, 1, t) for i, t in enumerate([*toxic, *[copied] * 20])]
    rows += [(-i - 1, 0, f"they w{i % 10} here {i}") for i in range(1000)]
    terms = learn_lexicon(spark.createDataFrame(rows, "doc_id long, label int, text string").coalesce(2))
    assert set(insults) <= set(terms)
    assert "onlycopied" not in terms


def test_words_with_combining_marks_are_learned_and_matched(spark):
    """Made-up Hindi texts; the one with the invented insult is labelled toxic."""
    names = ["राम", "सीता", "मोहन", "गीता", "किताब", "पानी", "घर", "सड़क", "बाज़ार", "स्कूल"]
    toxic = [f"{a} झिंगूड़ी {b} है" for a in names for b in names]
    clean = [f"{a} और {b} है" for a in names for b in names]
    rows = [(i, int(i < len(toxic)), t) for i, t in enumerate([*toxic, *clean])]
    sample = spark.createDataFrame(rows, "doc_id long, label int, text string").coalesce(2)
    assert "झिंगूड़ी" in learn_lexicon(sample)
    scored = sample.select("label", toxicity_score(sample["text"], fit_toxicity_model(sample)).alias("score")).collect()
    assert min(r.score for r in scored if r.label) > 0.5 > max(r.score for r in scored if not r.label)


def test_odd_texts_measure_as_free_of_terms():
    counter = TermCounter(["rude*"])
    assert counter.of(None) == counter.of("") == counter.of("!?") == [0.0] * 4
    assert counter.of("word " * 200_000) == [0.0] * 4
