import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.bpe import Encoder, Vocabulary
from tillroll.llm.queries import token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
with open(PATH, encoding="utf-8") as file:
    ENCODER = Encoder(Vocabulary(file.read()))
LIBRARY = Tokenizer.from_file(PATH)
#: Made-up texts with special tokens, signs of many scripts, repeats and odd white space.
ODD = [
    *("", " ", None, "<|startoftext|>hi<|endoftext|> there", "aaaa aaaaaaa AAAA", "İstanbul ΣΑΣ ß ﬁ é", "\x1c\x1d a\x85b c᠎ d​"),
    *("don't I'LL we've 12345 ½ ٣", "😀👍🏽 日本語 한국어", "nanana bababa", "word " * 30_000),
]


def expected(text):
    found = LIBRARY.encode(text or "", add_special_tokens=False)
    return found.ids, LIBRARY.decode(found.ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=5))
def test_any_text_encodes_like_the_library(texts):
    assert [(ids.tolist(), decoded) for ids, decoded in ENCODER.encode(iter(texts))] == [expected(t) for t in texts]


def test_digests_of_odd_rows(documents):
    rows = {r.doc_id: r for r in token_digests(documents(ODD), PATH).collect()}
    for number, text in enumerate(ODD):
        ids, decoded = expected(text)
        row = rows[number]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert token_digests(documents([]), PATH).count() == 0
