"""Embeddings, web pages and token files, on small made-up rows."""

import numpy as np
import pytest

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.embeddings import near_duplicate_vectors
from ledgerlens.llm.html_text import extract_main_text, main_text
from ledgerlens.llm.token_scan import document_lengths


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    rows = np.concatenate([base, base[:60] + 0.1 * rng.normal(size=(60, 16)), base[:5],
                           base[:1] + 0.05 * rng.normal(size=(40, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root, len(rows)).min(axis=1))
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 16, 1), (1003, [None] * 16, 1),
           (1004, [float("nan")] * 16, 1), (1005, [1.0, 2.0], 1)]
    data = [(i, x.tolist(), 0) for i, x in enumerate(rows)] + odd
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, class int")
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(found) == len(data)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum(), root[i])
    for i, *_ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert near_duplicate_vectors(vectors.where("false")).count() == 0


def test_vectors_of_every_length_link_within_it(spark):
    rng = np.random.default_rng(4)
    # Random vectors of three lengths, each followed by a near copy; one length needs splits.
    rows = []
    for size, n in ((32, 900), (24, 40), (48, 3)):
        for x in rng.normal(size=(n, size)):
            rows += [x.tolist(), (x + 0.01 * rng.normal(size=size)).tolist()]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()}
    assert found == {i: (1, i - i % 2) for i in range(len(rows))}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(70, 60), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 60: 60, 70: 60}


def test_main_text_without_template_and_asides(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu {i}</nav>"
                f"<article><h1>Title {i}</h1><p>First &amp; <b>best</b>\n {i}<br>more<p>Second {i}</p>"
                f"<div class='box'>Read on in the shop</div><div class=\"comment\">I agree {i}</div>"
                f"</article><div class='ad'>buy {i}</div><footer>&copy; {i}")

    rows = [(i, f"https://a.example/{i}", page(i), "x") for i in range(30)]
    rows += [(50, None, None, "x"), (51, "b", "", "x"), (52, "b", "just <i>text", "x"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = extract_main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    for i in range(30):
        assert texts[i] == f"Title {i}\n\nFirst & best {i} more\n\nSecond {i}"
    assert (texts[50], texts[51], texts[52]) == ("", "", "just text")
    assert found.count() == 34
    assert extract_main_text(pages.where("false")).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    def page(article):
        return f"<nav>menu</nav><article><p>Article {article}</p><div>Read on in the shop</div></article>"

    # Many copies of one article, and enough different ones to judge the template.
    articles = [0] * 200 + list(range(1, 12))
    rows = [(i, "https://a.example/x", page(a)) for i, a in enumerate(articles)]
    # Too few different pages to tell a template.
    rows += [(1000 + i, "https://b.example/x", page(i % 2)) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert [texts[i] for i in range(len(articles))] == [f"Article {a}" for a in articles]
    assert all(texts[1000 + i].startswith(f"Article {i % 2}") for i in range(20))


@pytest.mark.parametrize("around", [
    '<body class="right-sidebar">{}', '<div class="no-sidebar">{}</div>',
    '<div id="page-with-header">{}</div>', '<div class="widget">{}</div>',
    '<form action="/x"><nav>menu</nav>{}</form>', '<main class="search">{}</main>'])
@pytest.mark.parametrize("tag", ["article", 'article class="share"', "div"])
def test_class_words_around_the_text_leave_it(around, tag):
    text = f"<{tag}><h1>Title</h1><p>The text of the page</p></{tag.split()[0]}>"
    beside = ("<div class='ad'>buy</div><form>your name</form><div id='comments'>"
              "<article class='comment'>An answer that is longer than all the text</article></div>")
    for page in (around.format(text) + beside, around.format(text + beside)):
        assert main_text(page, set()) == "Title\n\nThe text of the page"


def test_lengths_across_blocks(spark):
    rng = np.random.default_rng(1)
    rows, expected = [], set()
    for file in ("a", "b", "c"):
        ids = rng.integers(0, 12, 500).astype("<u4")
        ends = np.flatnonzero(ids == 0)
        starts = np.concatenate(([0], ends[:-1] + 1))
        expected |= {(file, i, int(s), int(e - s + 1)) for i, (s, e) in enumerate(zip(starts, ends, strict=True))}
        cuts = [0, 0, *sorted(rng.integers(0, 500, 9).tolist()), 500]
        rows += [(file, i, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    rows += [("d", 0, None), (None, 0, b"\0\0\0\0"), ("e", 0, b"")]
    blocks = spark.createDataFrame(rows, "file string, block int, ids binary")
    found = document_lengths(blocks, 0).select("file", "document", "start", "n_tokens").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
