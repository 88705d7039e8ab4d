"""Secrets, page texts, BPE and the classifiers.  All texts and credentials are made up for the tests."""

import base64
import functools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from windowtide.llm import byte_bpe, factorization, secret_scan, toxicity, wrappers

TRICKY = [None, "", " ", "\n\n", "z" * 5000, "naïve 日本語 🙂 text", "x" * 30 + " " * 40 + "\t\r\n end", "it's 12345 -- ok?!"]


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [frozenset([frozenset([b"aki", b"kia"])])]
    (clause,) = secret_scan.trigram_query("(?:token|api_?key)=+")
    assert frozenset([b"tok", b"oke", b"ken"]) in clause and len(clause) == 3


def test_scan_equals_plain_search():
    pieces = ["Password: hunter22", "token=abc", "token:token:abcdefgh", "AKIA" + "Z9" * 9, "AKIASHORT", "0af3" * 7, "ſecret=abcdef",
              "é API-KEY apikey = 'a.b-c_d='", "eyJ", "deadbeef" * 2, "\n", " word ", "secret" * 3 + "=zzzzzzz"]
    rng = random.Random(3)
    texts = TRICKY + ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(300)]
    found = secret_scan.scan(pa.array(texts), secret_scan.BASE_RULES)
    hits = 0
    for text, spans in zip(texts, found):
        plain = []
        for number, rule in enumerate(secret_scan.BASE_RULES):
            pattern = "[0-9a-f]+" if rule.kind == "hex" else rule.pattern
            plain += [(m.start(), number, m.end()) for m in re.finditer(pattern, text or "") if len(m[rule.group]) >= rule.least]
        assert spans == [(s, secret_scan.BASE_RULES[n].kind, e) for s, n, e in sorted(plain)]
        hits += len(spans)
    assert hits > 300


def test_redaction():
    assert secret_scan.redact("a token=abcdef b", [(2, "assign", 14)]) == "a [assign] b"
    assert secret_scan.redact("0123456789", [(1, "x", 5), (3, "y", 7)]) == "0[x]789"


def test_secrets_as_columns(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TRICKY, "my secret: 123456"])], "id long, text string")
    out = rows.select("id", "text", secret_scan.secret_spans(F.col("text")).alias("s"), secret_scan.redacted(F.col("text")).alias("r")).collect()
    assert [r["r"] == r["text"] for r in out] == [True] * len(TRICKY) + [False]
    assert [len(r["s"]) for r in out] == [0] * len(TRICKY) + [1]


def page(title: str, body: str) -> str:
    return (f"<html><head><title>{title}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a><li>More</ul></nav>"
            f"<div class='cookie-notice'>We use cookies</div>{body}<div class=sidebar><p>Side words that go on and on</div>"
            f"<form><p>Sign up</p></form><!-- x <p>hidden</p> --><script>var a='<p>no</p>'</script><footer>&copy; me</footer></body></html>")


def test_page_texts(spark):
    pages = [
        (1, "http://a.org/1", page("t", "<article><h1>One &amp; two</h1><p>Some <b>bold</b>\n text<br>here</p><p>next</article>")),
        (2, "http://A.org/2", page("t", "<article><h1>Three</h1><div class='comments'><p>me too</p></div></article>")),
        (3, "http://b.org/1", page("t", "<div class=story><p>First words of it</p><p>and many more of them</p></div>")),
        (4, "http://b.org/2", page("t", "<div class=story><h2>Head</h2><p>Just this long text</p></div>")),
        (5, None, None), (6, "no url", ""), (7, "http://c.org", "plain &lt; text"), (7, "http://c.org", "plain &lt; text"),
        (8, "http://d.org", "<p>open <i>tags<p>and <more"),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    found = sorted((r["page_id"], r["text"]) for r in wrappers.main_text(table).collect())
    assert found == [
        (1, "One & two Some bold text here next"), (2, "Three"), (3, "First words of it and many more of them"),
        (4, "Head Just this long text"), (5, ""), (6, ""), (7, "plain < text"), (7, "plain < text"), (8, "open tags and <more")]
    assert wrappers.main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("body", [
    "<div class='content with-sidebar'><article>{}</article></div>", "<div class='content with-sidebar'><div class=post>{}</div></div>",
    "<article>{}</article>", "<div class='sidebar'><div class=post>{}</div></div>", "<form id=all>{}</form>"])
def test_names_do_not_drop_an_article(body):
    text = ("<h1>Finding things</h1><p>Words that open this made-up page</p><h2 id='related-work'>Related work</h2><p>Others did it before</p>"
            "<section id='search'><h2 id=search>Search</h2><p>How it was searched for, at length</p></section><div class='ad'><p>Buy</p></div>")
    html = page("t", body.format(text))
    assert wrappers.article_text(html, wrappers.article_path(wrappers.page_wrapper(html))) == (
        "Finding things Words that open this made-up page Related work Others did it before Search How it was searched for, at length")


def texts_of_host(pages: list[str]) -> list[str]:
    whole = functools.reduce(wrappers.merged, map(wrappers.page_wrapper, pages))
    return [wrappers.article_text(p, wrappers.article_path(whole)) for p in pages]


def test_article_is_whole_without_an_article_element():
    # Made-up pages with a menu and a legal notice that no name marks.
    def shown(body: str) -> str:
        return page("t", f"<div class=top><p><a href=/>Start</a> | <a href=/all>All</a></div><div class=post>{body}</div><div class=end><p>All rights reserved</div>")

    def story(n: int) -> str:
        return f"<h1><a href=/{n}>Head {n}</a></h1><p>Lead {n}</p><div class=body><p>{f'Long text {n} ' * 20}</p><p>{f'More of {n} ' * 20}</p></div>"

    def listed(n: int) -> str:
        return f"<p>Before {n}</p><ul>{''.join(f'<li>Item {i} of {n} with words</li>' for i in range(20))}</ul><p>After {n}</p>"

    for body in (story, listed):
        plain = [" ".join(re.sub("<[^>]*>", " ", body(n)).split()) for n in range(3)]
        assert texts_of_host([shown(body(n)) for n in range(3)]) == plain
        assert texts_of_host([f"<div class=post>{body(0)}</div>"] * 2) == plain[:1] * 2
        assert plain[0] in texts_of_host([shown(body(0))])[0]


@pytest.mark.parametrize("beside", [
    "<div id='comments'><p>{0}</p></div>", "<div id=sidebar><p>Side</p></div>", "<div id='ad-3'>Buy</div>", "<div class='comments'><p>{0}</p><p>{0}</p></div>",
    "<div class='newsletter-box'>Sign up</div>", "<div class='promo-inner'><p>Half price</p></div>", "<footer>By me</footer>"])
def test_what_is_not_the_article_inside_it(beside):
    # Comments are longer than the made-up article.
    other = beside.format("me too, and much more of it " * 20)
    html = page("t", f"<article><header><h1>Headline</h1></header><p>The first words.</p>{other}<p>The last words.</p></article>")
    assert texts_of_host([html]) == texts_of_host([html] * 3)[:1] == ["Headline The first words. The last words."]


def test_teasers_are_not_the_article():
    teasers = "<article class='card'><h3><a href=/2>Other story</a></h3><p>In short</p></article>" * 3
    html = page("t", f"<article class=story><h1>Headline</h1><p>{'Words of it. ' * 9}</p></article><section>{teasers}</section>")
    assert texts_of_host([html]) == ["Headline " + ("Words of it. " * 9).strip()]


@pytest.mark.parametrize("depth", [90, 600, 30_000])
def test_deeply_nested_pages_keep_their_text(depth):
    # Tags that a sloppy page never closes, and such that it does.
    for end in ("", "</div>" * depth):
        html = f"<body>{'<div>' * depth}<p>First words</p><nav>Menu</nav><p>and the last{end}</body>"
        assert texts_of_host([html, html]) == ["First words and the last"] * 2


def test_wrapper_grows_by_alignment():
    one, two = (wrappers.page_wrapper(h) for h in ("<div><h1>a</h1><p>b</p></div>", "<div><h1>c</h1><ul><li>x</li><li>y</li></ul><p>d</p></div>"))
    assert str(wrappers.merged(one, two)) == "<page><div><h1>#text</h1>(<ul>(<li>#text</li>)+</ul>)?<p>#text</p></div></page>"


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_bpe_equals_another_encoder(spark, ranks):
    with open(ranks, "rb") as file:
        lines = file.read()
    other = tiktoken.Encoding("other", pat_str=byte_bpe.PIECES.pattern, special_tokens={},
                              mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())})
    rng = random.Random(5)
    texts = TRICKY + ["".join(rng.choices("aaabeionrst \n1é日🙂'", k=rng.randint(1, 60))) for _ in range(500)]
    codec = byte_bpe.Codec(spark, ranks)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("ids", codec.encode(F.col("text")))
    for r in rows.withColumn("back", codec.decode(F.col("ids"))).withColumn("at", codec.offsets(F.col("text"))).withColumn(
            "both", codec.round_trip(F.col("text"))).collect():
        text = r["text"] or ""
        assert tuple(r["both"]) == (r["ids"], r["back"]) and bytes(r["back"]) == text.encode()
        assert np.frombuffer(r["ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert byte_bpe.decode_text([r["back"]]) == text
        assert len(r["at"]) * 4 == len(r["ids"])
        assert not text or (r["at"][0]["start"] == 0 and r["at"][-1]["end"] == len(text))


def test_toxicity_learns_pairs_and_stems(spark):
    rng = random.Random(1)
    # Made-up words: "glonk" insults only beside the group word "zarbs"; endings vary.
    def text(i: int) -> tuple[str, int]:
        words = rng.choices("one two three four five six seven eight".split(), k=20)
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["glonk" + rng.choice(["", "s", "er", "ing"])] * insult + ["zarbs"] * group
        rng.shuffle(words)
        return " ".join(words), int(insult and group)

    rows = [(i, *text(i)) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(9001, None, 1), (9002, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:1000]] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", toxicity.toxicity(docs, model).alias("p")).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in rows[1000:]]) > 0.95
    assert 0 <= got[9001] == got[9002] <= 1
    constant = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r[0] for r in docs.limit(3).select(toxicity.toxicity(docs, constant)).collect()} == {0.5}


def test_pair_tells_where_its_words_do_not():
    rng = np.random.default_rng(1)
    # Features 1 and 2 are each in half of the documents of either label; only whether they come together tells it.
    held = rng.random((2000, 2)) < 0.5
    documents = [np.unique(np.append(rng.integers(10, 18, 20), np.flatnonzero(h) + 1)) for h in held]
    labels = (held[:, 0] == held[:, 1]).astype(int)
    model = factorization.FactorizationMachine.unpacked(factorization.fit(documents[:1500], labels[:1500], 8).packed())
    scores = model.scores(np.concatenate(documents[1500:]), np.array([len(d) for d in documents[1500:]]))
    assert np.mean((scores >= 0.5) == labels[1500:]) > 0.95
