"""Every stage of the corpus pipeline on odd rows and on an empty table."""

import random

import corpus_pipeline
from ledgerlens.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river ran past old stone houses while people walked home under heavy evening rain with bread".split()
GERMAN = "der fluss zog an alten häusern vorbei während leute durch starken regen nach hause gingen und sangen".split()


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join(" ".join(rng.sample(words, 12)) + "." for _ in range(6))


def written(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet")


def test_each_stage_keeps_what_it_should(spark, scratch):
    rows = [(i, prose(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", "web", None) for i in range(12)]
    # The password is made up for the test.
    rows[3] = (3, rows[3][1] + " password=Zx81kQp0vTr7Lm2a", "en", None, None)
    rows += [(20, rows[5][1], None, None, None), (21, None, "en", "web", 0), (22, "", "en", "web", 0),
             (23, "two words", "en", "web", 9), (24, "$ # % & " * 30, None, "web", None),
             (25, prose(ENGLISH, 99) * 2000, "en", "web", None)]
    docs = written(spark, scratch, rows)
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert ids["quality rules"] == {*range(12), 20}
    assert ids["language identification"] == {*range(12), 20}
    assert ids["near-duplicate removal"] == ids["secret masking"] == {*range(12)}
    assert "Zx81kQp0vTr7Lm2a" not in docs.where("doc_id = 3").first().text
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()} == {*range(12)}


def test_an_empty_table_gives_no_pieces(spark, scratch):
    written(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
