"""Phrases, filter audits and shared lines against plain Python versions."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from ledgerlens.llm import phrases
from ledgerlens.llm.filter_audit import audit_filters
from ledgerlens.llm.line_dedup import drop_shared_lines

MARGIN = " \t\n\x0b\x0c\r"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: phrases of all lengths, odd white space, copies, shared lines."""
    draw = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "e", "Éta", "x#y", "ten%", "iota", "kappa"]
    shared = ["  A notice that many texts have ", "a notice THAT many texts have", "Short line"]
    rows = [(1, None, "en"), (2, "", None), (3, "one\n\n", "en"), (4, "\t\x0b \n.", "fr")]
    for i in range(5, 160):
        lines = [" ".join(draw.choices(words, weights=range(10, 0, -1), k=draw.randint(1, 60)))
                 for _ in range(draw.randint(1, 4))]
        lines.insert(draw.randint(0, len(lines)), draw.choice(shared))
        text = draw.choice(["\n", ". \n", "\r\n"]).join(lines).replace(" e ", draw.choice([" e, ", "\te  "]))
        rows.append((i, text, draw.choice(["en", "fr", None])))
    rows += [(200 + i, rows[20][1], draw.choice(["en", "fr"])) for i in range(5)]
    return rows


def brute_phrases(rows, min_count, top):
    """Counts every phrase of each language."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        ranked = []
        for p, a in found.items():
            if 100 * inside[p] >= 80 * a and inside[p]:
                continue
            score, _, left, right = min(
                (2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [phrases.CHUNK_BYTES, 300])
def test_phrases_equal_a_full_count(spark, texts, chunk, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, min_count=12, top=40).collect())
    assert found == brute_phrases(texts, 12, 40)
    assert len(found) == 120


def test_long_texts_are_cut_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 10)
    cut = list(phrases.blocks(["aa bb cc dd, ee ff gg hh", None, "I", "no end in this long text"]))
    assert len(cut) > 2
    assert b"".join(cut).replace(b".", b"") == b"aa bb cc dd ee ff gg hhino end in this long text"
    assert all(b"cc dd" in part or b"cc" not in part for part in cut)


def test_failures_of_the_border_are_followed(spark, monkeypatch):
    """Nothing is proposed, so every longer phrase is found by a second pass."""
    monkeypatch.setattr(phrases, "SAMPLE_MIN_COUNT", 10**9)
    docs = spark.createDataFrame([("a b c d. " * 40, "en")], "text string, lang string")
    found = phrases.mine_phrases(docs).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found] == [("a b c d", 40, 40, 40, 160, 1000000)]


@pytest.mark.parametrize("share", [0, 0.5, 0.9])
def test_two_passes_find_whatever_the_sample_missed(spark, texts, share, monkeypatch):
    """Only a share of the frequent phrases is proposed, so phrases of all lengths are missed."""
    count, propose, passes = phrases._counted, phrases.propose, []

    def thinned(sample, min_count):
        table = propose(docs.select("lang", "text"), 1)
        kept = np.random.default_rng(3).random(len(table)) < share
        return np.where(kept, table, 0).astype(np.uint8)

    monkeypatch.setattr(phrases, "propose", thinned)
    monkeypatch.setattr(phrases, "_counted", lambda *args: passes.append(args) or count(*args))
    docs = spark.createDataFrame([(i, t, lang or "und") for i, t, lang in texts], "doc_id long, text string, lang string")
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, min_count=12, top=40).collect())
    assert found == brute_phrases(texts, 12, 40)
    assert len(passes) == 2


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).isEmpty()


def brute_audit(rows, labels):
    """Applies the filters one after the other, in every order."""
    first, failed = {}, {}
    for key, text, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        failed[key] = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first}
        first.setdefault(text, key)
    out, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        ids = {key for key, _, lang in rows if (lang or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                bad = {k for k in ids if failed[k][name]}
                gone = left & bad
                left -= gone
                shapley[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(bad - gone), sum(sum(failed[k].values()) == 1 for k in bad),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_running_every_order(spark, texts, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.filter_audit.RANGE", 16)
    labels = {i: (i % 2, i % 3 if i % 5 else None) for i in range(0, 230, 2)}
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(999, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = audit_filters(docs.withColumn("part", docs["doc_id"]), marks)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()} == brute_audit(texts, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")).isEmpty()


def brute_lines(rows, min_chars=20, min_documents=3):
    holders = defaultdict(set)

    def key_of(line):
        return lowered(line.strip(MARGIN))

    for key, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(key)
    out = []
    for key, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (
            len(key_of(x)) >= min_chars and len(holders[key_of(x)]) >= min_documents
            and key < max(holders[key_of(x)]))]
        out.append((key, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_shared_lines_equal_a_plain_search(spark, texts):
    long = "Ünïque start\n" + "a line that is repeated very often\n" * 20_000
    rows = [r[:2] for r in texts] + [(300, long), (301, long + "end"), (302, long), (303, "ÉÀ" * 10), (304, "éà" * 10)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, one string, at int")
    found = sorted(tuple(r) for r in drop_shared_lines(docs).collect())
    assert found == brute_lines(rows)
    assert sum(r[3] for r in found) > 40_000


def test_shared_lines_of_odd_rows(spark):
    """Repeated rows are one document; rows without a key lose shared lines."""
    line = "the same line in every text"
    rows = [(1, line), (1, line), (1, line + "\nx"), (2, line), (None, line), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in drop_shared_lines(docs).collect())
    found = drop_shared_lines(docs.union(spark.createDataFrame([(3, line)], docs.schema))).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in found) == [
        (0, "", 0), (0, "", 1), (1, "", 1), (1, "", 1), (1, "x", 1), (2, "", 1), (3, line, 0)]
    assert drop_shared_lines(docs.limit(0)).isEmpty()

