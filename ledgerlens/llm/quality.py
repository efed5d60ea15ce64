"""Quality rules in a short-circuit cascade, built from Spark's own functions.

Each rule says which documents it rejects. A document is kept if no rule rejects
it, so the order of the rules changes the cost only: each rule's cost and
rejections are measured on a sample, and the rules that reject most for their
cost come first. Later rules never see what an earlier one has rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
# Runs in scripts that don't separate words by spaces, with the marks and signs in them.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}"
            r"\p{IsMyanmar}\p{IsTibetan}\p{IsYi}\p{IsJavanese}\p{IsBalinese}\p{IsTai_Le}"
            r"\p{IsNew_Tai_Lue}\p{IsTai_Tham}ー\u3000-\u303F\uFF00-\uFF0F\uFF1A-\uFF20]+")
REPEAT_WINDOW = 8
# About this many rows measure the rules. The sample sets their order alone.
SAMPLE_ROWS = 2_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def symbols_in(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SYMBOLS, "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at these ascending positions."""
    steps = F.transform(starts, lambda at, i: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_starts(windows: Column) -> Column:
    """Positions of the windows that occur twice or more, ascending."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return let(placed, lambda own: F.sort_array(F.transform(
        F.filter(own, lambda x, i: (x["w"] == F.get(own, i + 1)["w"])
                 | ((i > 0) & (x["w"] == F.get(own, F.greatest(i - 1, F.lit(0)))["w"]))),
        lambda x: x["i"])))


def repeated_words(words: Column) -> Column:
    """Words in 8-word windows that the text has twice or more, the first included.

    Windows are compared by 64-bit hashes. Positions are only sorted for texts
    in which some window repeats.
    """
    # Near the end, fewer words are hashed; those hashes equal no full window's.
    windows = let(F.transform(words, lambda word: F.xxhash64(word)), lambda own: F.transform(
        own, lambda word, i: F.xxhash64(
            word, *(F.get(own, i + ahead) for ahead in range(1, REPEAT_WINDOW)))))
    found = let(windows, lambda own: F.when(
        F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(
        let(_repeated_starts(own), _covered)))
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(found).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named condition, over a text and its words, under which a text is rejected."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _capitals(text: Column, words: Column) -> Column:
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return 2 * F.length(F.regexp_replace(text, r"\P{Lu}+", "")) > letters


def _overlong(text: Column, words: Column) -> Column:
    """Whether words are too long, apart from scripts that put no spaces between them."""
    spaced = F.regexp_replace(F.array_join(words, " "), UNSPACED, " ")
    return (F.length(F.array_join(words, "")) > 25 * F.size(words)) & let(
        words_of(spaced), lambda own: F.length(F.array_join(own, "")) > 25 * F.size(own))


def _lines_like(text: Column, pattern: str) -> Column:
    """The share of a text's lines, empty ones apart, that match."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    return let(lines, lambda own: F.try_divide(
        F.size(F.filter(own, lambda line: line.rlike(pattern))), F.size(own)))


# What every text must pass.
BASE_RULES = (
    Rule("fewer than 20 words", lambda text, words: F.size(words) < 20),
    Rule("over 30 % of words in repeated passages",
         lambda text, words: 100 * repeated_words(words) > 30 * F.size(words)),
)
# What marks junk among texts that pass the base rules.
RULES = (
    Rule("over one symbol for three words",
         lambda text, words: 3 * symbols_in(text) > F.size(words)),
    Rule("mostly capitals", _capitals),
    Rule("over 80 % of the words of a short text used before",
         lambda text, words: (F.size(words) < 400)
         & (5 * F.size(F.array_distinct(words)) < F.size(words))),
    Rule("words of over 25 characters on average", _overlong),
    Rule("over 90 % of lines in a list", lambda text, words: _lines_like(text, r"^\s*[-*•●▪◦‣·]") > 0.9),
    Rule("over 30 % of lines cut off", lambda text, words: _lines_like(text, r"(\.\.\.|…)\s*$") > 0.3),
    Rule("more digits than letters",
         lambda text, words: F.length(F.regexp_replace(text, r"\P{Nd}+", ""))
         > F.length(F.regexp_replace(text, r"\P{L}+", ""))),
)


def rejected_by(rules: tuple[Rule, ...], text: Column, words: Column) -> Column:
    """Whether one of the rules rejects the text; the first that does ends the search."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, words), True).otherwise(verdict)
    return verdict


def cheapest_first(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text",
                   rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections for their cost, measured on a sample of about ``rows`` rows.

    Rows are drawn where they lie. What a query costs without a rule is taken off.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    sample = stored(docs.select(F.coalesce(text, F.lit("")).alias("text")).sample(share, seed=3)
                    .withColumn("words", words_of(F.col("text"))))

    def measured(rejects: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.select(F.count_if(rejects)).head()[0], time.perf_counter() - began

    nothing = (F.length("text") < 0) | (F.size("words") < 0)
    measured(nothing)
    overhead = measured(nothing)[1]
    gains = []
    for rule in rules:
        rejected, seconds = measured(rule.rejects(F.col("text"), F.col("words")))
        gains.append(rejected / max(seconds - overhead, 0.001))
    order = sorted(range(len(rules)), key=lambda i: -gains[i])
    return tuple(rules[i] for i in order)


def keep_good(docs: DataFrame, text: str = "text",
              rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """The rows that no rule rejects, with all their columns.

    A null or empty text has no words and is rejected by the base rules.
    Repeated rows are judged alike.
    """
    ordered = cheapest_first(docs, rules, text)
    whole = F.coalesce(docs[text], F.lit(""))
    return docs.where(~let(words_of(whole), lambda own: rejected_by(ordered, whole, own)))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``key``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. A null
    text counts as empty: all measures are 0, and it fails the base rules.
    Other columns are left out.
    """
    ordered = cheapest_first(docs, rules, text)
    whole = F.coalesce(docs[text], F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            rejected_by(ordered, whole, words).alias("rejected"))

    rows = docs.select(
        docs[key].alias("key"), let(words_of(whole), measures).alias("m"),
        symbols_in(whole).alias("n_symbols"), duplicate_lines(whole).alias("n_dup_lines"))
    base_failed = (F.col("m.n_words") < 20) | (
        100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    return rows.select(
        F.col("key").alias(key), "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines",
        "m.n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & ~F.col("m.rejected")).alias("kept"))
