import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.quality_model import AttentionModel, quality_score

#: Made-up texts: repeated windows that overlap, repeated lines, symbols, odd white space.
TEXTS = [
    None, "", " \t\n", "one two\x0bthree\x0c four\r\n five six", "a b c d e f g h " * 3, "x " * 50, "same line\nsame line\n \n\nother",
    "#tag $5 <b> a|b %% & **", "é" * 30_000, " ".join(f"w{i}" for i in range(30)) + " " + " ".join(f"w{i}" for i in range(12)),
]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize(("scores", "label", "least"), [("quality_scores", "quality", 0.97), ("toxicity_scores", "toxic", 0.93)])
def test_held_out_accuracy(spark, scores, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = getattr(queries, scores)(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)


def test_odd_rows_get_scores(documents):
    rows = documents([*TEXTS, TEXTS[3]]).select("doc_id", quality_score(F.col("text"), AttentionModel()).alias("s")).collect()
    scores = {r.doc_id: r.s for r in rows}
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[3] == scores[len(TEXTS)]
