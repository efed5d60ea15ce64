"""Phrases that occur together more often than their parts suggest.

Frequent phrases are found by sampling first. The frequent phrases of a sample are
proposed, and one pass over all texts counts these exactly, together with their
negative border: every phrase whose two shorter parts are proposed. If a phrase of
the border turns out frequent, the sample missed it, and longer phrases that contain
it may be frequent too. A second pass counts all of these at once, looking only at
places near a missed phrase. The sample decides how much the second pass has to
count, never the result.

A proposal is a bit in a table of fixed size. Phrases that share a bit only cause
others to be counted in vain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.storage import stored

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# A phrase is dropped if a longer one has at least this many percent of its occurrences.
ABSORBED = 80
# One of this many rows is in the sample, where fewer occurrences make a proposal.
SAMPLE_ONE_IN = 8
SAMPLE_MIN_COUNT = 2

BITS = 26
CHUNK_BYTES = 1_500_000

_BREAK = b"."
_TABLE = bytearray(bytes(range(256)).lower())
_TABLE[0x09] = 0x20
for _sign in b",;:!?\x0a\x0b\x0c\x0d":
    _TABLE[_sign] = _BREAK[0]


def blocks(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts in lower case (A-Z), with one sign for all that ends a piece.

    A block holds about CHUNK_BYTES; a longer text is cut where a piece ends.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8").translate(_TABLE))
        size += len(held[-1])
        if size < CHUNK_BYTES:
            continue
        whole, at = _BREAK.join(held), 0
        while len(whole) - at >= CHUNK_BYTES:
            end = whole.find(_BREAK, at + CHUNK_BYTES)
            end = len(whole) if end < 0 else end
            yield whole[at:end]
            at = end
        held, size = [whole[at:]], len(whole) - at
    if held:
        yield _BREAK.join(held)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the phrases are in a table of bits."""
    at = hashes >> np.uint64(64 - BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _word_hashes(words: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """A hash of each word that depends on its language too."""
    return _mixed(pd.util.hash_array(words, categorize=False)
                  + pd.util.hash_array(languages, categorize=False))


def _longer(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hashes of phrases with another word at their end."""
    return _mixed(hashes * np.uint64(31) + last)


@F.pandas_udf(LongType())
def bit_of(languages: pd.Series, phrases: pd.Series) -> pd.Series:
    """The place of each phrase in a table of bits."""
    words = phrases.str.split(" ", expand=True)
    own = languages.to_numpy(object)
    hashes = _word_hashes(words[0].to_numpy(object), own)
    for i in range(1, words.shape[1]):
        here = words[i].notna().to_numpy()
        hashes[here] = _longer(hashes[here], _word_hashes(words[i].to_numpy(object)[here], own[here]))
    return pd.Series((hashes >> np.uint64(64 - BITS)).astype(np.int64))


def _tokens(block: bytes, language: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The block's different words, their hashes, and which word is at each place.

    The first word is the sign that ends a piece.
    """
    tokens = pc.ascii_split_whitespace(pa.array([b". " + block.replace(_BREAK, b" . ")]).cast(pa.string()))
    tokens = tokens.flatten()
    tokens = tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()
    words = tokens.dictionary
    hashed = _word_hashes(words.to_numpy(zero_copy_only=False), np.array([language], object))
    return words, hashed, tokens.indices.to_numpy().astype(np.int64)


def _extendable(hashed: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that can still grow: the places where phrases begin, and their hashes."""
    word, inside = hashed[at], at > 0
    hashes, whole = word, inside
    for length in range(1, LONGEST):
        if length > 1:
            hashes = _longer(hashes[:-1], word[length - 1:])
            whole = whole[:-1] & inside[length - 1:]
        places = np.flatnonzero(whole)
        yield places, hashes[places]


def _near(missed: np.ndarray, hashed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each place can be part of a phrase that contains a missed one."""
    near = np.zeros(len(at), bool)
    for length, (places, hashes) in enumerate(_extendable(hashed, at), 1):
        around = np.add.outer(places[_has(missed, hashes)], np.arange(length - LONGEST, LONGEST))
        near[around.clip(0, len(at) - 1)] = True
    return near


def phrase_counts(block: bytes, language: str, proposed: np.ndarray,
                  frequent: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Occurrences of the block's phrases whose shorter parts are both proposed.

    Single words, and the number of all words (as an empty phrase), are counted too.
    With the table of phrases that such a pass found to be ``frequent``, only phrases
    that it left out are counted: those whose shorter parts are frequent, or were left
    out as well.
    """
    words, hashed, at = _tokens(block, language)
    if frequent is None:
        yield _batch(language, pa.array([""]), np.array([np.count_nonzero(at)]))
    else:
        at = np.where(_near(frequent & ~proposed, hashed, at), at, 0)
    # For each place: the phrase of the current length that begins there, or -1.
    at = np.where(at > 0, at, -1)
    n = np.bincount(at[at >= 0], minlength=len(words))
    names, hashes, last = words, hashed, np.arange(len(words))
    seen = np.full(len(words), frequent is not None)
    for length in range(1, LONGEST + 1):
        new = ~seen & (n > 0)
        if new.any():
            yield _batch(language, names.filter(pa.array(new)), n[new])
        if length == LONGEST:
            return
        if frequent is None:
            usable = _has(proposed, hashes)
        else:
            usable = ~seen | _has(frequent, hashes)
            seen &= _has(proposed, hashes)
        at = np.where((at >= 0) & usable[at], at, -1)
        both = (at[:-1] >= 0) & (at[1:] >= 0)
        found, pairs = pd.factorize(at[:-1][both] * len(hashes) + at[1:][both])
        if not len(pairs):
            return
        n = np.bincount(found)
        at = np.full(len(both), -1)
        at[both] = found
        first, second = np.divmod(pairs, len(hashes))
        seen = seen[first] & seen[second]
        last = last[second]
        hashes = _longer(hashes[first], hashed[last])
        names = pc.binary_join_element_wise(names.take(pa.array(first)), words.take(pa.array(last)), " ")


def _batch(language: str, names: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(language), len(names)), names, pa.array(n.astype(np.int64))],
        ["lang", "phrase", "n"])


def _blocks_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            own = batch.filter(pc.equal(batch["lang"], language))
            for block in blocks(x.as_py() for x in own["text"]):
                yield block, language


def _counted(docs: DataFrame, *tables: np.ndarray) -> DataFrame:
    """One pass over all texts; see ``phrase_counts``."""
    # Mostly zeros while phrases are few, so every executor gets them compressed.
    sent = docs.sparkSession.sparkContext.broadcast([zlib.compress(table, 1) for table in tables])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_tables = [np.frombuffer(zlib.decompress(table), np.uint8) for table in sent.value]
        for block, language in _blocks_by_language(batches):
            yield from phrase_counts(block, language, *own_tables)

    found = docs.mapInArrow(task, "lang string, phrase string, n long")
    # A task has few phrases twice, so counting before the exchange would gain little.
    return found.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _table_of(bits: DataFrame) -> np.ndarray:
    """The table with these bits (``at``) set: 8 MB, however many they are."""
    at = F.col("at") + 1
    held = bits.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(1 << (BITS - 3), np.uint8)
    for row in held.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        table[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return table


def propose(sample: DataFrame, min_count: int) -> np.ndarray:
    """The table of phrases with at least ``min_count`` occurrences in a sample.

    Phrases of LONGEST words are left out, as none contains them. Hashes stand for the
    phrases, since a proposal needs no name.
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, language in _blocks_by_language(batches):
            _, hashed, at = _tokens(block, language)
            hashes, n = np.unique(np.concatenate([own for _, own in _extendable(hashed, at)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    found = sample.mapInArrow(task, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))
    return _table_of(found.where(F.col("n") >= min_count).select(
        F.shiftrightunsigned("hash", 64 - BITS).alias("at")))


def frequent_phrases(docs: DataFrame, min_count: int, proposed: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to LONGEST words with at least
    ``min_count`` occurrences, counted over all of ``docs`` (``lang`` and ``text``). The
    empty phrase counts all words of its language."""
    enough = (F.col("n") >= min_count) | (F.col("phrase") == "")
    found = stored(_counted(docs, proposed).where(enough))
    extendable = (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < LONGEST)
    frequent = _table_of(found.where(extendable).select(bit_of("lang", "phrase").alias("at")))
    if not (frequent & ~proposed).any():
        return found
    return found.union(stored(_counted(docs, proposed, frequent).where(enough)))


def _scored(found: DataFrame) -> DataFrame:
    """Each phrase of several words with its lowest-scoring cut: ``l`` and ``r``
    occurrences of the two parts, and the ``score``."""
    counts = found.select("lang", F.col("phrase").alias("part"), "n")
    length = F.size(F.split("phrase", " "))
    cuts = found.where(length > 1).select(
        "lang", "phrase", length.alias("length"), F.col("n").alias("a"),
        F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.join(counts.withColumnRenamed("n", "l"), ["lang", "part"])
    cuts = cuts.withColumn("part", F.expr("substring(phrase, length(part) + 2)"))
    cuts = cuts.join(counts.withColumnRenamed("n", "r"), ["lang", "part"])
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    return cuts.groupBy("lang", "phrase").agg(
        F.first("length").alias("length"), F.first("a").alias("a"),
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score")


def _inner_phrases(phrase: Column, length: Column) -> Column:
    """The phrases of two words or more inside a longer one."""
    words = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda size: F.transform(
        F.sequence(F.lit(1), length - size + 1),
        lambda at: F.array_join(F.slice(words, at, size), " "))))


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang",
                 min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly their
    words belong together.

    Words are runs between spaces and tabs; punctuation and line breaks end a phrase.
    A phrase with ``a`` occurrences, whose parts have ``l`` and ``r``, scores two
    million times a / (l + r), rounded down, at the cut where this is lowest. Phrases
    with less than ``min_count`` occurrences don't count, nor do those that mostly
    occur inside a longer phrase. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    A null language is ``und``; null and empty texts have no words; repeated rows count
    each time; ties go to more occurrences, then to the phrase that sorts first. An
    empty table gives no rows. Other columns are left out.
    """
    rows = docs.select(F.coalesce(docs[language].cast("string"), F.lit("und")).alias("lang"),
                       docs[text].alias("text"))
    proposed = propose(rows.sample(1 / SAMPLE_ONE_IN, seed=11), SAMPLE_MIN_COUNT)
    found = frequent_phrases(rows, min_count, proposed)

    scored = stored(_scored(found))
    longer = (scored.where("length > 2")
              .select("lang", F.explode(_inner_phrases(F.col("phrase"), F.col("length"))).alias("phrase"),
                      F.col("a").alias("inside"))
              .groupBy("lang", "phrase").agg(F.max("inside").alias("inside")))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.expr(f"100 * cast(inside as decimal(20)) < {ABSORBED} * cast(a as decimal(20))"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = found.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
