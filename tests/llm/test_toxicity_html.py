import numpy as np
import pytest

from ledgerwise.llm.html_text import Node, extract_text, marginals, page_texts
from ledgerwise.llm.toxicity import document_toxicity, may_learn, score_toxicity


def test_toxicity_of_held_out_documents(spark, sf_dir):
    got = document_toxicity(spark, sf_dir).toPandas()
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").toPandas()
    assert len(got) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert got.score.between(0, 1).all() and ((got.score >= 0.5) == (got.predicted == 1)).all()
    held = got[got.held_out].merge(labels, on="doc_id")
    assert len(held) > 30 and (held.predicted == held.toxic).mean() >= 0.97


def test_odd_documents_and_labels(spark):
    # Insults and texts are made up for the test.
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 300, 30)) + (" you are a gr0mble" if i % 3 == 0 else ""), "x")
            for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(1, None), (None, 1), (2, 7)],
                                   "doc_id long, toxic int")
    rows += [(None, None, "x"), (5, "", "x"), (5, "", "x"), (9000, "you gromble", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = score_toxicity(docs, labels, may_learn()).toPandas()
    assert len(got) == len(rows)
    assert got[got.doc_id == 9000].predicted.tolist() == [1] and got.predicted.sum() == 201
    assert score_toxicity(docs, labels.limit(0), may_learn()).toPandas().score.eq(0).all()
    assert score_toxicity(docs.limit(0), labels, may_learn()).count() == 0


# Made-up pages for the test.
ARTICLE = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
           "<div class=\"ad\">Buy now.</div><article><h1>A &amp; B</h1><p>First  <b>bold\n text<br><p>Second &#8212; one, with words "
           "enough to read.</p><script>var t='</p>';</script><div class='comments'><p>Nice post!</p></div></article>"
           "<footer>&copy; me</footer></body></html>")
PLAIN = ("<body><div id='menu'><a href=1>One</a> <a href=2>Two</a></div><div><h1>Title here</h1><p>A paragraph with many plain words "
         "in it, as texts have them.</p></div><div class='sidebar'><p>More</p></div><form>Name <input name=n></form>")


def test_main_text(spark):
    rows = [(i, "u", ARTICLE, 1) for i in range(40)] + [(90, None, PLAIN, 1), (91, "u", None, 1), (92, "u", "", 1), (92, "u", "<", 1),
                                                        (93, "u", "<!-- " + "<p>x</p>" * 1000, 1), (94, "u", "<div>" * 3000, 1)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[0] == "A & B\nFirst bold text\nSecond — one, with words enough to read."
    assert got[90] == "Title here\nA paragraph with many plain words in it, as texts have them."
    assert got[91] == "" and got[93] == "" and got[94] == ""
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_without_head_end_and_with_closed_drawings(spark):
    pages = [ARTICLE, ARTICLE.replace("</head>", ""), ARTICLE.replace("</head><body>", ""),
             ARTICLE.replace("<h1>", "<svg class='a>b' /><h1>"), ARTICLE.replace("<h1>", "<svg><text>no</text></svg><h1>")]
    rows = [(i, "u", html) for i, html in enumerate(pages)]
    got = {r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {"A & B\nFirst bold text\nSecond — one, with words enough to read."}


def test_articles_of_all_pages(spark, sf_dir):
    import re
    from html import unescape

    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    got = page_texts(spark, sf_dir).collect()
    assert len(got) == len(html)
    for r in got:
        inner = re.search(r"<article>(.*)</article>", html[r["page_id"]], re.S)[1]
        blocks = (" ".join(unescape(re.sub(r"</?b>|<br>", " " if "br" in x else "", x)).split()) for x in re.split(r"</?(?:p|h1)>", inner))
        assert r["text"].replace(" ", "") == "\n".join(b for b in blocks if b).replace(" ", "")
        assert r["n_chars"] == len(r["text"])


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    below = np.array([[0.8, 0.2], [0.3, 0.7]])
    nodes = [Node("t0", -1, ())] + [Node(f"t{i}", int(rng.integers(0, i)), ()) for i in range(1, 8)]
    odds = {f"tag t{i}": float(rng.normal()) for i in range(8)}
    total, content = 0.0, np.zeros(8)
    for states in np.ndindex(*[2] * 8):
        p = 1.0
        for i, s in enumerate(states):
            p *= below[states[nodes[i].parent] if i else 0][s] * np.exp(odds[f"tag t{i}"] * s)
        total += p
        content += p * np.array(states)
    assert marginals(nodes, odds, below) == pytest.approx((content / total).tolist())
