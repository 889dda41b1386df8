"""Language identification in two steps: the language family first, then the language within it.

Linear support vector machines do both. One machine per pair of families votes
for the family, and one per pair of languages inside it votes for the language,
so close relatives are told apart by a machine that saw nothing else. The
features are the shares of hashed letter triples in the text.

The machines are fitted to a bounded sample of labelled documents for each
language; every document is classified over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.folds import fold
from edgewise.llm.text import pieces, utf8

FEATURE_BITS = 12
SAMPLE_PER_LANGUAGE = 500
HOLD_OUT_FOLDS, HELD_OUT = 3, 1
UNDETERMINED = "und"
_DRAWS = 64
# Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "indo-aryan": ("hi", "bn", "mr", "gu", "pa", "ne", "ur", "si"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tt"),
    "semitic": ("ar", "he", "am", "mt"),
    "baltic": ("lt", "lv"),
}
_FAMILY = {language: family for family, members in FAMILIES.items() for language in members}
# Letters in lower case; every other ASCII sign counts as a gap between words.
_SIGN = np.zeros(256, np.uint32)
_SIGN[97:123] = np.arange(97, 123)
_SIGN[65:91] = np.arange(97, 123)
_SIGN[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class Machine:
    """Speaks for ``above`` if its margin is positive, else for ``below``."""

    above: str
    below: str
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def triples(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature number of each letter triple of a text column, its row, and each row's triple count."""
    data, offsets = utf8(column)
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(rows, np.int64)
    sign = _SIGN[data]
    code = (sign[:-2] << np.uint32(16)) | (sign[1:-1] << np.uint32(8)) | sign[2:]
    row = np.repeat(np.arange(rows), np.diff(offsets))
    use = (row[:-2] == row[2:]) & (sign[1:-1] > 0)
    code, row = code[use], row[:-2][use]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    return bucket.astype(np.int64), row, np.bincount(row, minlength=rows)


def shares(text: str) -> np.ndarray:
    """The features of one text."""
    bucket, _, size = triples(pa.array([text]))
    return (np.bincount(bucket, minlength=1 << FEATURE_BITS) / max(1, size[0])).astype(np.float32)


def _sample_shares(batches):
    """Features in place of texts, so that a sampled row has the same size however long its text is."""
    for batch in batches:
        for part in pieces(batch, "text"):
            found = [shares(text).tobytes() for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array(found, pa.binary())], ["doc_id", "lang", "shares"]
            )


def fit_machine(x: np.ndarray, y: np.ndarray, rounds: int = 40, cost: float = 1e-6) -> tuple[np.ndarray, float]:
    """A linear support vector machine for labels -1 and 1 by dual coordinate descent on the squared hinge loss."""
    rng = np.random.default_rng(0)
    rows = np.hstack([x, np.full((len(x), 1), 0.05, np.float32)])
    weight = np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum())) * len(y) / 2
    ridge = cost / weight
    curve = (rows * rows).sum(axis=1) + ridge
    alpha, w = np.zeros(len(y)), np.zeros(rows.shape[1])
    for _ in range(rounds):
        for i in rng.permutation(len(y)):
            step = max(alpha[i] + (1 - y[i] * (rows[i] @ w) - ridge[i] * alpha[i]) / curve[i], 0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * rows[i]
    return w[:-1].astype(np.float32), float(w[-1] * 0.05)


def _machines(x: np.ndarray, names: np.ndarray) -> list[Machine]:
    found = []
    for a, b in combinations(sorted(set(names)), 2):
        use = (names == a) | (names == b)
        found.append(Machine(a, b, *fit_machine(x[use], np.where(names[use] == a, 1.0, -1.0))))
    return found


def fit_languages(x: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit to one row of :func:`shares` for each entry of ``languages``."""
    language = np.array(languages, dtype=object)
    family = np.array([_FAMILY.get(name, name) for name in languages], dtype=object)
    members = {f: sorted(set(language[family == f])) for f in sorted(set(family))}
    return LanguageModel(
        members, _machines(x, family), {f: _machines(x[family == f], language[family == f]) for f in members}
    )


def _vote(machines: list[Machine], names: list[str], features, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the position in ``names`` with the most votes, and how sure its closest vote is."""
    bucket, row, size = features
    votes, least = np.zeros((rows, len(names))), np.full((rows, len(names)), np.inf)
    for m in machines:
        margin = np.bincount(row, weights=m.weights[bucket], minlength=rows) / np.maximum(size, 1) + m.bias
        for name, side in ((m.above, margin), (m.below, -margin)):
            k = names.index(name)
            votes[:, k] += side > 0
            least[:, k] = np.minimum(least[:, k], side)
    # Equal votes: the larger of the smallest margins decides.
    best = np.argmax(votes + 0.5 / (1 + np.exp(-np.clip(least, -30, 30))), axis=1)
    return best, 1 / (1 + np.exp(-np.clip(4 * least[np.arange(rows), best], -30, 30)))


def predict(model: LanguageModel, column) -> tuple[list[str], np.ndarray]:
    """The language of each row of a text column and a score from 0 to 1."""
    rows = len(column)
    names, scores = np.full(rows, UNDETERMINED, dtype=object), np.zeros(rows)
    if not model.families:
        return names.tolist(), scores
    features = triples(column)
    families = list(model.families)
    family, sure = _vote(model.between, families, features, rows)
    for k, name in enumerate(families):
        own = family == k
        if own.any():
            language, close = _vote(model.within[name], model.families[name], features, rows)
            names[own] = np.array(model.families[name], dtype=object)[language[own]]
            scores[own] = np.minimum(sure, close)[own]
    texts = column.to_pylist()
    for i in range(rows):
        # Most texts show a letter at once; only those without any are read to the end.
        if not texts[i] or not any(map(str.isalpha, texts[i])):
            names[i], scores[i] = UNDETERMINED, 0.0
    return names.tolist(), scores


def learn_languages(docs: DataFrame, may_learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit to at most ``per_language`` documents of each language, drawn by a hash of their id; equal rows count once."""
    known = docs.where(may_learn).where("lang is not null and octet_length(text) > 0")
    known = known.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))).withColumn("text_id", F.xxhash64("text"))
    key = ["doc_id", "lang", "text_id"]
    picked = known.select(*key).distinct().withColumn("draw", F.xxhash64("doc_id"))
    # The first round deals each language to many tasks, so the second gets a bounded number of rows.
    for group in (["lang", F.pmod("draw", F.lit(_DRAWS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_id", "text_id"))
        picked = picked.withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    sample = known.join(F.broadcast(picked.select(*key)), key).select("doc_id", "lang", "text")
    rows = sample.mapInArrow(_sample_shares, "doc_id long, lang string, shares binary").distinct()
    rows = rows.orderBy("lang", "doc_id", "shares").toPandas()
    x = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(len(rows), 1 << FEATURE_BITS)
    return fit_languages(x, rows["lang"].tolist())


def identify_languages(docs: DataFrame, may_learn: Column) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    Learns from the rows for which ``may_learn`` holds and ``lang`` is known.
    A NULL text, or one without letters, is ``und`` with score 0; so is every
    text if there is nothing to learn from.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs, may_learn))

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                names, scores = predict(model.value, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with one fold of three held out from learning."""
    held_out = F.coalesce(fold("doc_id", HOLD_OUT_FOLDS) == HELD_OUT, F.lit(False))
    found = identify_languages(tables.read(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
