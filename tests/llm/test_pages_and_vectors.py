"""Archives, page text and vectors, on small made-up rows with odd ones."""

import hashlib
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import vector_duplicates, vector_search, warc
from pulseboard.llm.html_text import extract_text, main_text


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 700)
    pages = {1: "é" * 900, 2: "é" * 900, 3: "short", 4: "short", 5: None, 6: "", 7: "x\r\n\r\nWARC/1.1\r\n" * 500}
    df = spark.createDataFrame([(k, None if k == 3 else f"http://a.example/{k} ü\n", v) for k, v in pages.items()],
                               "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(df).collect()}
    for k, v in pages.items():
        data = (v or "").encode()
        kind = ("revisit", 2) if k == 1 else ("response", None)
        assert got[k] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    assert warc.archive_round_trip(df.limit(0)).count() == 0


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p>a &amp; b<br>  c</p><p>d", "a & b c\nd"),
    ("<header>Top</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
     "<main><h1>Title</h1><p>First <b>bold</b> words.<p>To.</main><section id=comments><p>Nice!</p></section>"
     "<form>Name</form><footer>(c)</footer>", "Title\nFirst bold words.\nTo."),
    ("<ul>" + "<li><a href=/x>Link</a></li>" * 9 + "</ul><div><p>" + "Long text here. " * 20 + "</p><p>Short.</p><p>"
     + "More of the text. " * 20 + "</p></div>", "\n".join(["Long text here. " * 20, "Short.", "More of the text. " * 20])
     .replace(" \n", "\n").strip())])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'>{}</div>", "<div class='content no-sidebar'><article>{}</article></div>",
    "<article class='post with-sidebar'>{}</article>", "<div class=sidebar><main>{}</main></div>", "<form><main>{}</main></form>",
    "<main><h1></h1><div class=widget><article>{}</article></div></main>", "<article class=widget>{}</article>"])
def test_names_of_layouts_hide_no_article(page):
    text = "One sentence of the article. " * 9
    beside = "<div class=sidebar>Beside</div><section id=comments><article class=comment>Nice!</article></section>"
    assert main_text(page.format(f"<p>{text}</p>{beside}<p>{text}</p>")) == "\n".join([text.strip()] * 2)


def test_a_very_long_paragraph_hides_no_others():
    lines = ["Ordinary words. " * 9 + str(i) for i in range(30)]
    lines.insert(12, "Long" * 5000)
    links = "<ul>" + "<li><a href=/x>Link</a></li>" * 9 + "</ul>"
    assert main_text(links + "".join(f"<p>{x}</p>" for x in lines)) == "\n".join(lines)


WORDY = "An ordinary paragraph of the article, with more words in it than any menu has, and some more of them."


@pytest.mark.parametrize("tag", ["div", "article"])
def test_article_without_what_stands_beside_it(tag):
    inside = ["The list's first item", "Its second item", "This paragraph has nothing but links"]
    page = f"""<div class="site-header">The site and its slogan</div><{tag} class="content"><p>{WORDY}</p>
        <ul><li>{inside[0]}</li><li>{inside[1]}</li></ul><p><a href="x">This paragraph has</a> <a href="y">nothing but links</a></p>
        <p>{WORDY}</p><div class="comment-list"><p>{WORDY} A reader says so.</p></div></{tag}>
        <div class="site-footer"><p>{WORDY} All rights reserved.</p></div>"""
    assert main_text(page).split("\n") == [WORDY, *inside, WORDY]


def test_time_does_not_grow_with_depth():
    def seconds(n):
        start = process_time()
        assert main_text("<div><b>x" * n).count("x") == n
        return process_time() - start
    assert seconds(40_000) < 40 * seconds(4000)


def test_extract_text_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (2, None, "<p>x</p>", 6)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "u", "", 0), (2, None, "x", 1)]


def vectors(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 16))
    near = base[:10].repeat(8, axis=0) + random.standard_normal((80, 16)) * 0.08
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 40 else 1) for i, v in enumerate([*base, *near, *near[:9]])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, rows[50][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize("part", [1500, 5])
def test_near_duplicate_vectors_against_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(vector_duplicates, "PART", part)
    rows, df = vectors(spark)
    fit = [r for r in rows if r[0] < 500]
    units = np.array([r[1] for r in fit])
    units /= np.linalg.norm(units, axis=1)[:, None]
    label = np.array([r[2] for r in fit])
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    reach = np.arange(len(fit))
    for _ in fit:
        reach = np.minimum(reach, np.where(near, reach, 10**6).min(axis=1))
    want = {r[0]: (0, r[0]) for r in rows} | {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(near.sum(axis=1), reach))}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(df).collect()}
    assert near.sum() > 100 and got == want


def test_top_inner_products_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    rows, df = vectors(spark)
    fit = {r[0]: np.floor(np.array(r[1]) * 256).astype(int) for r in rows if r[0] < 500 or r[0] in (502, 600)}
    want = {(q, n + 1, -v, s) for q in fit if q % 50 == 0 for n, (s, v) in enumerate(
        sorted(((int(fit[q] @ x), -v) for v, x in fit.items() if v != q), reverse=True)[:5])}
    got = vector_search.top_inner_products(df, F.col("vec_id") % 50 == 0)
    assert set(map(tuple, got.collect())) == want
    assert vector_search.top_inner_products(df.limit(0), F.lit(True)).count() == 0
    assert vector_duplicates.near_duplicate_vectors(df.limit(0)).count() == 0


def test_top_inner_products_of_repeated_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.5, 0.0]), (1, [0.25, 0.0]), (2, [0.0, 0.75])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_inner_products(df, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 192 * 256), (1, 128 * 256), (1, 64 * 256)]
