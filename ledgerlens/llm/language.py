"""Language identification by nearest centroid over character n-grams.

A text is a vector of TF-IDF weights of its hashed letter n-grams (one to three
letters, word edges included), normalised to length one. Each language has a few
clustered centroids; the closest by cosine wins. A text further from it than any
text of its language should be is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 8192
# The model is fitted on about this many labelled rows of each language, and on the
# first SAMPLE_CHARS characters of each. Everything else covers whole tables and texts.
SAMPLE_ROWS = 500
SAMPLE_CHARS = 20_000
CENTROIDS = 4
# A text is rejected if its cosine is below this part of the least cosine that
# the sample of its language has.
REACH = 0.3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram occurs, or None for a text without a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return None
    # One gap for each run of other characters, and one at either end.
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.where(is_letter, points, 0)[keep]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    one = codes * np.uint64(0x9E3779B97F4A7C15)
    two = (one[:-1] ^ codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    three = (two[:-1] ^ codes[2:]) * np.uint64(0x165667B19E3779F9)
    hashed = np.concatenate((one[codes > 0], two, three)) >> np.uint64(64 - 13)
    return np.bincount(hashed.astype(np.int64), minlength=FEATURES)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids in rows, with the language and the least accepted cosine of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def vectors(self, counts: list[np.ndarray]) -> np.ndarray:
        return _normalised(np.log1p(np.array(counts, np.float32)) * self.weights)

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float, bool]]:
        """(language, cosine, accepted) of each text."""
        counts = [ngram_counts(text) if text else None for text in texts]
        out = [(UNKNOWN, 0.0, False)] * len(counts)
        rows = [i for i, c in enumerate(counts) if c is not None and len(self.languages)]
        for at in range(0, len(rows), 512):
            part = rows[at:at + 512]
            cosines = self.vectors([counts[i] for i in part]) @ self.centroids.T
            best = cosines.argmax(axis=1)
            for i, k, cosine in zip(part, best, cosines.max(axis=1), strict=True):
                out[i] = (str(self.languages[k]), float(min(max(cosine, 0.0), 1.0)),
                          bool(cosine >= self.least[k]))
        return out


def _clustered(rows: np.ndarray, k: int, seed: int = 7, rounds: int = 12) -> np.ndarray:
    """Up to k centroids of rows of length one, by spherical k-means."""
    rng = np.random.default_rng(seed)
    centroids = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _normalised(np.array([
            rows[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i]
            for i in range(len(centroids))], np.float32))
    return centroids


def labelled_sample(labelled: DataFrame, text: str = "text", language: str = "lang",
                    key: str = "doc_id", rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """About ``rows`` rows of each language, the same ones on every run."""
    usable = labelled.select(F.substring(text, 1, SAMPLE_CHARS).alias("text"), F.col(language).alias("lang"),
                             F.xxhash64(key, text).alias("draw")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return pd.DataFrame({"text": [], "lang": []})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows / n)])
    drawn = usable.where((F.col("draw") / float(1 << 64) + 0.5) < share[F.col("lang")])
    return drawn.orderBy("draw").limit(2 * rows * len(sizes)).toPandas()


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  key: str = "doc_id") -> LanguageModel:
    """Learn centroids from a bounded sample of labelled rows.

    Rows with a null language, or without a letter where their text begins, are
    passed over. If none are left, the model knows no language.
    """
    sample = labelled_sample(labelled, text, language, key)
    # One table holds the sample and is worked on in place: it is large for one machine.
    rows, usable = np.empty((len(sample), FEATURES), np.float32), []
    for i, text_counts in enumerate(map(ngram_counts, sample["text"])):
        if text_counts is not None:
            rows[len(usable)] = np.log1p(text_counts)
            usable.append(i)
    if not usable:
        nothing = np.zeros((0, FEATURES), np.float32)
        return LanguageModel(nothing.sum(axis=0), nothing, np.empty(0, object), np.empty(0, np.float32))
    rows, own = rows[:len(usable)], sample["lang"].to_numpy()[usable]
    weights = (np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))) + 1).astype(np.float32)
    for at in range(0, len(rows), 512):
        rows[at:at + 512] = _normalised(rows[at:at + 512] * weights)
    centroids, languages, least = [], [], []
    for lang in sorted(set(own)):
        members = rows[own == lang]
        found = _clustered(members, CENTROIDS)
        centroids.append(found)
        languages += [lang] * len(found)
        least += [REACH * float((members @ found.T).max(axis=1).min())] * len(found)
    return LanguageModel(weights, np.concatenate(centroids), np.array(languages, object),
                         np.array(least, np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      ) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``accepted``.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted; so
    is every text if the model knows no language. Only the text decides.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(texts.iloc[at:at + 512]) for at in range(0, len(texts), 512)]
            yield pd.DataFrame([row for part in parts for row in part],
                               columns=["lang", "score", "accepted"])

    return predict(docs[text])
