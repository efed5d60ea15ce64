"""Secret scanning: a random forest tells secrets from look-alikes.

A pattern finds every long run of key characters with a digit in it, every issued
credential, and whatever follows a word that announces one. The forest judges each by its length, character transitions, coverage by dictionary words,
the document's path and the neighbouring words. Everything runs on Spark's own
functions and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.operators.joins import bounded_broadcast

# Formats that only issued credentials have, and words that announce one.
ISSUED = (r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])|"
          r"(?:glpat-|xox[abps]-|sk_live_)[A-Za-z0-9_\-]{6,}+|"
          r"eyJ[A-Za-z0-9_\-]{20,}+(?:\.[A-Za-z0-9_\-]++)*+)")
ANNOUNCING = (r"(?i:password|passwd|pwd|secret|token|api[_\- ]?key|access[_\- ]?key|auth|"
              r"bearer|credential)")
ANNOUNCED = ANNOUNCING + r"[^A-Za-z0-9]{1,6}$"
ASSIGNED = r"[=:]\s*[\"']?$"
# Text that may follow an announcing word without being set to it, as in "secret garden".
PROSE = r"^(\p{L}\p{Ll}*+(?:['’\-]\p{Ll}++)*+|[^\p{L}\p{N}]{1,3})$"

KEY_CHARACTERS = r"[A-Za-z0-9+/_\-]"
# An announced value ends at white space or a quote, without the sentence's own signs.
CANDIDATE = (
    rf"(?<![A-Za-z0-9]){ISSUED}|"
    rf"(?<=[\s\"'=:>])(?<={ANNOUNCING}[^A-Za-z0-9]{{1,6}})[^\s\"'=:>]"
    rf"(?:[^\s\"'.,;)]|[.,;)]++(?![\s\"']|$))*+|"
    rf"(?<!{KEY_CHARACTERS})(?=[A-Za-z+/_\-]*+[0-9])(?:[A-Za-z0-9]|[+/_\-](?!{ISSUED})){{12,}}+")
CONTEXT = 32  # characters before a candidate that count as its neighbours
MASK = "[secret]"
TELLING = 6  # characters from which a value is no chance part of other text
# The forest is fitted on at most this many labelled findings; scanning covers everything.
FITTED_FINDINGS = 20_000
DICTIONARY_WORDS = 300

HARMLESS_PATH = r"(?i)(test|example|sample|fixture|\.lock$|docs?/)"
HARMLESS_NEIGHBOUR = r"(?i)(sha\d*|md5|commit|checksum|digest|uuid|etag|card|order|invoice)\W{1,6}$"


def _values(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))


def candidates(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """``text_id``, ``path``, ``candidate``, ``start`` (from 0) and ``before`` of each
    place of each candidate in each different text."""
    parts = docs.select(
        F.xxhash64(text).alias("text_id"),
        F.coalesce(docs[path].cast("string"), F.lit("")).alias("path"),
        _values(text).alias("values"), F.split(text, CANDIDATE).alias("gaps"))
    places = F.transform("values", lambda value, i: F.struct(
        i.alias("place"), value.alias("candidate"), F.length(F.get("gaps", i)).alias("gap"),
        F.substring(F.concat(F.coalesce(F.get("gaps", i - 1), F.lit("")),
                             F.coalesce(F.get("values", i - 1), F.lit("")), F.get("gaps", i)),
                    -CONTEXT, CONTEXT).alias("before")))
    found = parts.select("text_id", "path", F.explode(places).alias("p")).select(
        "text_id", "path", "p.*").distinct()
    so_far = Window.partitionBy("text_id", "path").orderBy("place")
    end = F.sum(F.col("gap") + F.length("candidate")).over(so_far)
    return found.select("text_id", "path", "candidate",
                        (end - F.length("candidate")).cast("int").alias("start"), "before")


def _prose() -> Column:
    return F.col("candidate").rlike(PROSE) & ~F.col("before").rlike(ASSIGNED)


def surely_secret() -> Column:
    """Whether a candidate has an issued format, or an announcing word is set to it."""
    return F.col("candidate").rlike(f"^{ISSUED}") | F.col("before").rlike(ANNOUNCED) & ~_prose()


def known_findings(found: DataFrame) -> DataFrame:
    """Candidates whose kind is certain, with ``is_secret``: issued formats and
    values that an announcing word is set to are secrets; plain numbers,
    checksums and the like are not."""
    secret = surely_secret()
    harmless = (F.col("candidate").rlike(r"^[0-9+/_\-]+$") | _prose()
                | F.col("before").rlike(HARMLESS_NEIGHBOUR))
    return found.withColumn("is_secret", F.when(secret & ~harmless, 1).when(
        harmless & ~secret, 0)).where("is_secret is not null")


def dictionary(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of four letters or more in all documents."""
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), F.lit(0))).alias("w"))
    return [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w")
            .limit(DICTIONARY_WORDS).collect()]


def features(words: list[str]) -> dict[str, Column]:
    """What the forest looks at, by name."""
    own, before = F.col("candidate"), F.col("before")
    size = F.length(own)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(own, pattern, "")) / size

    covered = F.length(F.regexp_replace(F.lower(own), "|".join(words) or "$^", ""))
    return {
        "length": size, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hexadecimal": share("[0-9a-f]"), "signs": share(r"[+/_\-]"),
        "letter_to_digit": F.regexp_count(own, F.lit("[A-Za-z](?=[0-9])")) / size,
        "digit_to_letter": F.regexp_count(own, F.lit("[0-9](?=[A-Za-z])")) / size,
        "case_changes": F.regexp_count(own, F.lit("[a-z](?=[A-Z])")) / size,
        "dictionary": 1 - covered / size,
        "harmless_path": F.col("path").rlike(HARMLESS_PATH),
        "issued": own.rlike(f"^{ISSUED}"), "prose": own.rlike(PROSE),
        "announced": before.rlike(ANNOUNCED), "assigned": before.rlike(ASSIGNED),
        "harmless_neighbour": before.rlike(HARMLESS_NEIGHBOUR),
    }


def _vectors(found: DataFrame, words: list[str]) -> DataFrame:
    columns = {f"f_{k}": v.cast("double") for k, v in features(words).items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        found.withColumns(columns)).drop(*columns)


def fit_forest(labelled: DataFrame, words: list[str]) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (``candidate``, ``before``, ``path``,
    ``is_secret``), or None if they are all of one kind."""
    sample = labelled.orderBy(F.xxhash64("candidate", "before")).limit(FITTED_FINDINGS)
    sample = stored(sample.withColumn("label", F.col("is_secret").cast("double")))
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(_vectors(sample, words))


def scan(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text",
         path: str = "source") -> DataFrame:
    """Every place of every candidate of every text with the forest's verdict.

    Returns ``text_id`` (a hash of the whole text), ``path``, ``candidate``,
    ``start``, ``before``, ``probability`` and ``is_secret``. Without labelled
    findings, the candidates of certain kind teach the forest; if there is only
    one kind to learn from, an announcing word or issued format decides. Null and
    empty texts have no findings; equal texts with equal paths share theirs.
    """
    found = stored(candidates(docs, text, path))
    words = dictionary(docs, text)
    forest = fit_forest(known_findings(found) if labelled is None else labelled, words)
    if forest is None:
        plain = surely_secret()
        return found.withColumn("probability", plain.cast("double")).withColumn("is_secret", plain)
    judged = forest.transform(_vectors(found, words))
    return judged.select(*found.columns, vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1).alias("is_secret"))


def mask_secrets(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with each secret in its text replaced by a mask; no row goes.

    A value that is a secret at one place of a text is masked at all of them. Short
    values and plain words are masked where they are candidates, not within prose.
    """
    secrets = scan(docs, None, text, path).where("is_secret").groupBy(
        F.col("text_id").alias("__text_id")).agg(F.collect_set("candidate").alias("__secrets"))
    rows = docs.withColumn("__text_id", F.xxhash64(text)).join(
        bounded_broadcast(stored(secrets)), "__text_id", "left")
    parts = F.zip_with(F.split(text, CANDIDATE), _values(text), lambda gap, value: F.concat(
        gap, F.when(F.array_contains("__secrets", value), MASK).otherwise(
            F.coalesce(value, F.lit("")))))
    telling = F.filter("__secrets", lambda s: (F.length(s) >= TELLING) & ~s.rlike(PROSE))
    masked = F.when(F.col("__secrets").isNotNull(), F.aggregate(
        telling, F.array_join(parts, ""), lambda t, s: F.replace(t, s, F.lit(MASK))))
    return rows.withColumn(text, F.coalesce(masked, F.col(text))).select(docs.columns)
