"""Language identification in two steps: first the family, then the language within it.

Telling German from French takes few features; telling Spanish from Portuguese takes all a
model has. So one set of linear support vector machines separates language families, and
another, one for each pair of languages of a family, votes within the family. Features are
hashed character pairs and triples, with letters in lower case and all else as a space.

The models learn from at most ``SAMPLE_DOCS`` documents of each language, chosen by a hash of
their id; predictions read whole texts.

Defined cases: a null text, or one without a letter, gets ``und`` and score 0. If no labelled
document exists, every text gets ``und``. With one language, every other text gets it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.inputs import table

UNDETERMINED = "und"
SAMPLE_DOCS = 500
FEATURE_BITS = 13
EPOCHS = 12
PENALTY = 1e-4

# Families of common languages, by ISO 639-1 code. A language that isn't here is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed character pairs and triples, at length 1."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = ((chars >= 97) & (chars <= 122)) | (chars >= 0xAA)
    chars = np.concatenate([[32], np.where(letter, chars, 32), [32]]).astype(np.uint32)
    pairs = chars[:-1] * np.uint32(0x9E3779B1) ^ chars[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(31) + chars[2:] * np.uint32(0xC2B2AE3D)
    shift, size = np.uint32(32 - FEATURE_BITS), 1 << FEATURE_BITS
    counts = np.bincount(pairs >> shift, minlength=size) + np.bincount(triples >> shift, minlength=size)
    return np.sqrt(counts / counts.sum())


def fit_svm(x: np.ndarray, y: np.ndarray, seed: int = 0) -> np.ndarray:
    """A linear support vector machine for labels -1 and 1, by averaged subgradient steps.
    The last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    rng, w, mean, step = np.random.default_rng(seed), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    weight = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 16)):
            step += 1
            wrong = part[y[part] * (x[part] @ w) < 1]
            w *= 1 - 1 / (step + 10)
            w += (weight[wrong] * y[wrong]) @ x[wrong] / (PENALTY * (step + 10) * len(part))
            mean += (w - mean) / step
    return mean


@dataclass(frozen=True)
class Voters:
    """One machine for each pair of classes."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray

    def vote(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes for each row, margins settling ties, and how surely it
        won: the mean of its duels, each squashed to 0..1."""
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        margin = np.column_stack([x, np.ones(len(x))]) @ self.weights.T
        scale = np.abs(margin).mean() + 1e-12
        sure = 1 / (1 + np.exp(-np.clip(4 * margin / scale, -30, 30)))
        votes, share = np.zeros((2, len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += margin[:, k] >= 0
            votes[:, b] += margin[:, k] < 0
            share[:, a] += sure[:, k]
            share[:, b] += 1 - sure[:, k]
        share /= len(self.classes) - 1
        best = np.argmax(votes + share / 2, axis=1)
        return best, share[np.arange(len(x)), best]


def fit_voters(x: np.ndarray, labels: np.ndarray) -> Voters:
    classes = tuple(sorted(set(labels)))
    pairs, weights = tuple(combinations(range(len(classes)), 2)), []
    for a, b in pairs:
        rows = np.isin(labels, (classes[a], classes[b]))
        weights.append(fit_svm(x[rows], np.where(labels[rows] == classes[a], 1.0, -1.0)))
    return Voters(classes, pairs, np.array(weights))


@dataclass(frozen=True)
class LanguageModel:
    families: Voters
    languages: dict[str, Voters]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.vote(x)
        lang = np.full(len(x), UNDETERMINED, dtype=object)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, score = self.languages[name].vote(x[rows])
                lang[rows] = np.array(self.languages[name].classes, dtype=object)[best]
                sure[rows] *= score
        return lang, sure


def fit_model(rows: Iterable[tuple[str, str]]) -> LanguageModel | None:
    """A model from (text, language) pairs; none if no text has a letter."""
    rows = [(text_features(text), lang) for text, lang in rows if text and has_letter(text)]
    if not rows:
        return None
    x, langs = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=object)
    families = np.array([_FAMILY.get(lang, lang) for lang in langs], dtype=object)
    within = {f: fit_voters(x[families == f], langs[families == f]) for f in set(families)}
    return LanguageModel(fit_voters(x, families), within)


def held_out() -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled documents of each language.

    A first cut by hash keeps about twice as many, so no task sorts all documents of a language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select(
        "text", F.col("lang").alias("label"), F.xxhash64("doc_id").alias("place")
    )
    counts = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    wanted = F.pmod("place", F.lit(1 << 30)) / (1 << 30) < F.lit(2 * per_language) / F.col("n")
    order = Window.partitionBy("label").orderBy("place", F.xxhash64("text"))
    rows = (
        known.join(F.broadcast(counts), "label")  # one row a language
        .where(wanted)
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= per_language)
    )
    return fit_model((r["text"], r["label"]) for r in rows.select("text", "label").toLocalIterator())


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` for a text column."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        for begin in range(0, len(texts) if model else 0, 256):
            part = [t.as_py() for t in texts[begin : begin + 256]]
            known = [i for i, t in enumerate(part) if t and has_letter(t)]
            if known:
                at = np.array(known) + begin
                langs[at], scores[at] = model.predict(np.array([text_features(part[i]) for i in known]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    return predict(text)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predicted = predict_language(F.col("text"), learn_languages(docs))
    return docs.select("doc_id", held_out().alias("held_out"), predicted.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
