"""Very long, broken and empty input to the corpus operators. All texts are made up."""

import time
import tracemalloc

import numpy as np
from ledgerlens.llm import embeddings, html_text, language, quality, secrets


def test_languages_of_long_texts_are_learned(spark):
    rows = [(i, f"{word} " * 9000, lang) for i in range(6)
            for word, lang in (("the house and the garden", "en"), ("das Haus und der Garten", "de"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    found = docs.select("lang", language.identify_language(docs, model).alias("p")).collect()
    assert all(r.p.lang == r.lang for r in found)


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en"), (3, "12", "en")],
                                 "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = language.fit_languages(rows)
        found = docs.select(language.identify_language(docs, model).alias("p")).collect()
        assert {tuple(r.p) for r in found} == {("und", 0.0, False)}


def test_long_values_and_pages_are_read_in_linear_time(spark):
    secret = "password: " + "-".join("a" * 50_000)  # not a real credential
    docs = spark.createDataFrame([(secret, "x")], "text string, source string")
    assert secrets.scan(docs).count() <= 1
    began = time.perf_counter()
    page = "<body><p>first " + "<a " * 100_000 + "<p>last"
    assert [text for _, text in html_text._elements(page)]
    assert time.perf_counter() - began < 5


def test_vectors_of_any_length_reach_few_leaves():
    rng = np.random.default_rng(3)
    reached = []
    for size in (16, 384):
        rows = rng.normal(size=(6000, size))
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        forest = embeddings.grow_forest(rows, 60_000, iter(range(10**6)))
        reached.append(np.mean([len(x) for x in embeddings.leaves_of(forest, rows)]))
    assert max(reached) < 1.3 * min(reached)


def test_junk_lines_are_rejected_and_prose_is_kept(spark):
    words = [" ".join(f"{word}{chr(97 + i)}" for word in "plain sentences say one thing after another".split())
             for i in range(9)]
    texts = {"prose": "\n".join(words), "list": "\n".join("- " + w for w in words),
             "cut": "\n".join(w + "..." for w in words), "digits": " ".join(str(i * 7919) for i in range(90))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id for r in quality.quality_report(docs).collect() if r.kept} == {"prose"}


def test_language_sample_is_held_once(spark):
    """Learning takes little more memory than the sample's own table."""
    docs = spark.range(2400).selectExpr("id as doc_id", "concat('some words ', id) as text",
                                        "concat('l', id % 6) as lang")
    tracemalloc.start()
    try:
        model = language.fit_languages(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(set(model.languages)) == 6
    assert peak < 2.5 * 2400 * language.FEATURES * 4
