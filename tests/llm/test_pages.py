import base64
import hashlib
import uuid

from tillroll.llm.extraction import learn_weights, main_text
from tillroll.llm.warc import read_warc, write_warc

#: Made-up payloads; some hold text that looks like a record of its own.
FAKE = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAYLOADS = [FAKE, None, "", "same é", "same é", FAKE * 3, "same é", "WARC/1.1\r\n", "long " * 100_000]


def test_archives_return_what_was_written(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}" if i else None, p) for i, p in enumerate(PAYLOADS)]
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    found = {int(r.record_id): r for r in read_warc(spark, f"{folder}/archives").collect()}
    assert len(found) == len(PAYLOADS)
    for number, payload in enumerate(PAYLOADS):
        content = (payload or "").encode()
        row = found[number]
        first = next(i for i, p in enumerate(PAYLOADS) if (p or "") == (payload or ""))
        assert row.payload_bytes == len(content)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == number else ("revisit", str(first)))


def test_records_with_very_long_urls_are_read_back(spark, tmp_path):
    urls = [f"http://example.org/{'a' * size}" for size in (5, 16_000, 16_384, 100_000, 5)]
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    rows = [(i, url, f"page {i}") for i, url in enumerate(urls)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    found = {int(r.record_id): r.url for r in read_warc(spark, f"{folder}/archives").collect()}
    assert found == dict(enumerate(urls))


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(1, "same"), (2, "same"), (2, "own"), (2, "same"), (3, "own"), (None, "same")]
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    table = spark.createDataFrame([(i, None, p) for i, p in pages], "page_id long, url string, html string")
    write_warc(table.coalesce(1), folder)
    found = sorted((r.record_id or "", r.record_type, r.refers_to or "", r.payload_bytes) for r in read_warc(spark, f"{folder}/archives").collect())
    assert [f for f in found if f[0]] == [
        ("1", "response", "", 4), ("2", "response", "", 3), ("2", "revisit", "1", 4), ("2", "revisit", "1", 4), ("3", "revisit", "2", 3)
    ]


WEIGHTS = {"": 2.0, "nav": -3.0, "ul": -3.0, "li": -3.0, "a": -1.0, "div": -1.0, "p": -0.1, "h1": -0.1}
PAGE = """<html><head><title>t</title><script>var a="<p>no</p>"</script></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp;  chips</h1><div class="ad">Buy now</div><p>First <b>bo</b>ld &eacute;<br>line<p>Second.
<form>Your mail</form></article><section id="comments"><p>I like it very much</p></section><footer>&copy; us</footer>"""


def test_main_text_leaves_out_what_is_no_article():
    assert main_text(PAGE, WEIGHTS) == "Fish & chips\nFirst bold é line\nSecond."


def test_a_long_menu_inside_an_article_does_not_split_it():
    menu = "".join(f'<li><a href="#{i}">Part {i}</a></li>' for i in range(40))
    page = f"<article><h1>Fish</h1><p>A short lead.</p><nav><ul>{menu}</ul></nav><p>{'word ' * 50}</p></article>"
    assert main_text(page, WEIGHTS) == "Fish\nA short lead.\n" + " ".join(["word"] * 50)


def test_pages_without_text():
    assert [main_text(p, WEIGHTS) for p in (None, "", "<p></p>", "<!-- x", "<nav>a b</nav>")] == [""] * 5
    assert main_text("just <text", WEIGHTS) == "just <text"


def test_articles_inside_sidebars_and_comments_stay_out():
    words = "word " * 30
    page = f"""<main><p>{words}</p></main><aside><article><h2>Teaser</h2><p>{words}</p></article><p>More</p></aside>
<div class="comments"><article><p>{words}</p></article></div>"""
    assert main_text(page, WEIGHTS) == words.strip()
    assert main_text(f"<nav>Menu<article><p>{words}</p></article>", WEIGHTS) == words.strip()


def test_names_that_deny_a_sidebar_mark_none():
    words = "word " * 30
    assert main_text(f'<div class="content no-sidebar"><p>{words}</p></div>', WEIGHTS) == words.strip()
    assert main_text(f'<div class="sidebar no-border"><p>{words}</p></div>', WEIGHTS) == ""


def test_weights_are_learned_from_odd_tables(spark):
    rows = [(1, "<article><p>a b</p></article><ul><li>c</ul>"), (1, None), (None, "<article>"), (2, "")]
    weights = learn_weights(spark.createDataFrame(rows, "page_id long, html string"))
    assert weights["li"] < weights["p"] and weights[""] >= 1
    assert learn_weights(spark.createDataFrame([], "page_id long, html string")) == {"": 1.0}
