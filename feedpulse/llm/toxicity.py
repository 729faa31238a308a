"""Toxicity scores from a weighted lexicon.

Texts are lower-cased and folded first, so that look-alike letters of other scripts and digits
that stand for letters ("1d10t") match plain spellings. An Aho-Corasick automaton then finds
every lexicon entry at the start of a word in one pass over the text, whatever the lexicon's
size. Matches inside an exception phrase don't count. The summed weights, on their own and for
the text's length, give the score.

The lexicon is learned from labelled documents: word beginnings much more frequent in toxic
ones, weighted by log odds. Words with such a beginning that only harmless documents use become
exceptions, and so do phrases of two or three words around one ("trash can"), if toxic documents would
have them too were they as common there. At most ``SAMPLE_DOCS`` labelled documents are used, chosen by a hash of their id.

Defined cases: an empty or null text has no matches and gets the score of a text without any.
Without labelled documents of both kinds the lexicon is empty and every score is the base rate.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.inputs import table

SAMPLE_DOCS = 8_000
THRESHOLD = 0.3
STEM_CHARS = range(4, 13)
# An entry occurs in at least so many toxic documents, and so large a share of them.
MIN_TOXIC_DOCS = 3
MIN_TOXIC_SHARE = 0.01
MIN_WEIGHT = 3.0
# An exception phrase occurs in at least so many harmless documents, and as many toxic ones lack it.
MIN_PHRASE_DOCS = 3

# Letters of other scripts that look like Latin ones, then digits and signs used as letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k",
    "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ѵ": "v",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOKALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """The text in lower case with look-alikes and letter-like digits replaced."""
    return (text or "").lower().translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, exception phrases, and the curve from the two
    features of a text (see :func:`features`) to its score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        out.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        out.add_word(phrase, (len(phrase), lexicon.weights.get(phrase, 0.0), True))
    if len(out):
        out.make_automaton()
    return out


def features(folded: str, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Logarithms of the weight matched in all, and of that for every thousand characters."""
    found: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight, *exception) in matcher.iter(folded) if len(matcher) else ():
        start = end - size + 1
        if start and folded[start - 1].isalpha():
            continue
        if exception:
            if not folded[end + 1 : end + 2].isalpha():
                spared.append((start, end))
        else:
            found[start] = max(weight, found.get(start, 0.0))
    if spared:
        found = {at: w for at, w in found.items() if not any(lo <= at <= hi for lo, hi in spared)}
    total = sum(found.values())
    return float(np.log1p(total)), float(np.log1p(1000 * total / max(len(folded), 200)))


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge, w = np.diag([1e-6, 0.05, 0.05]), np.zeros(3)
    for _ in range(25):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return tuple(float(v) for v in w)


def _phrases(text: str, weights: dict[str, float]) -> dict[str, set[str]]:
    """For each lexicon entry in a folded text, the phrases of up to three words around it."""
    words = [match.span() for match in _WORD.finditer(text)]
    joined = [text[a:b] == " " for (_, a), (b, _) in zip(words, words[1:])]  # with the next word
    found: dict[str, set[str]] = {}
    for i, (start, end) in enumerate(words):
        entry = next((text[start : start + n] for n in STEM_CHARS if n <= end - start and text[start : start + n] in weights), None)
        if entry:
            for first, last in ((i - 1, i), (i, i + 1), (i - 1, i + 1), (i - 2, i), (i, i + 2)):
                if first >= 0 and last < len(words) and all(joined[first:last]):
                    found.setdefault(entry, set()).add(text[words[first][0] : words[last][1]])
            found.setdefault(entry, set())
    return found


def exception_phrases(rows: list[tuple[str, int]], weights: dict[str, float]) -> list[str]:
    """Phrases around entries that only harmless documents use. Few enough of them say nothing: if a
    phrase were as common in the toxic documents with its entry, ``MIN_PHRASE_DOCS`` would have it."""
    entries, phrases = (Counter(), Counter()), (Counter(), Counter())
    for text, toxic in rows:
        for entry, around in _phrases(text, weights).items():
            entries[toxic][entry] += 1
            phrases[toxic].update((entry, phrase) for phrase in around)
    return [
        phrase for (entry, phrase), n in phrases[0].items()
        if n >= MIN_PHRASE_DOCS and not phrases[1][entry, phrase] and n * entries[1][entry] >= MIN_PHRASE_DOCS * entries[0][entry]
    ]


def learn_lexicon(rows: Iterable[tuple[str | None, int]]) -> Lexicon:
    """A lexicon from (text, 0 or 1) pairs; copies of a text count once."""
    rows = list({fold(text): int(toxic) for text, toxic in rows}.items())
    counts, stems = (Counter(), Counter()), (Counter(), Counter())
    size = [0, 0]
    for text, toxic in rows:
        size[toxic] += 1
        words = {sys.intern(w) for w in _WORD.findall(text)}
        counts[toxic].update(words)
        stems[toxic].update({w[:n] for w in words for n in STEM_CHARS if n <= len(w)})
    if not size[0] or not size[1]:
        return Lexicon({}, (), (20.0 if size[1] else -20.0, 0.0, 0.0))

    def weight(stem: str) -> float:
        odds = lambda n, of: (n + 0.5) / (of - n + 0.5)
        return float(np.log(odds(stems[1][stem], size[1]) / odds(stems[0][stem], size[0])))

    least = max(MIN_TOXIC_DOCS, MIN_TOXIC_SHARE * size[1])
    likely = {s: w for s, n in stems[1].items() if n >= least and (w := weight(s)) >= MIN_WEIGHT}
    weights: dict[str, float] = {}
    covered: set[str] = set()
    for stem in sorted(likely, key=lambda s: (len(s), s)):
        if any(stem[:n] in covered for n in STEM_CHARS):
            continue
        covered.add(stem)
        # Spelled out as far as most of its documents agree: "idiot" rather than "idio".
        full = max((s for s in likely if s.startswith(stem) and stems[1][s] >= 0.8 * stems[1][stem]), key=len)
        weights[full] = likely[full]
    words = (w for w, n in counts[0].items() if n >= 2 and not counts[1][w] and w not in weights and any(w[:k] in weights for k in STEM_CHARS))
    exceptions = tuple(sorted({*words, *exception_phrases(rows, weights)}))
    draft = Lexicon(weights, exceptions, (0.0, 0.0, 0.0))
    matcher = automaton(draft)
    x = np.array([features(text, matcher) for text, _ in rows])
    return Lexicon(weights, exceptions, _fit_curve(x, np.array([t for _, t in rows])))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """The score from 0 to 1 of a text column."""

    matchers: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not matchers:
            matchers.append(automaton(lexicon))
        base, total, dense = lexicon.curve
        found = np.array([features(fold(t.as_py()), matchers[0]) for t in texts]).reshape(-1, 2)
        return pa.array(_sigmoid(base + found @ np.array([total, dense])))

    return score(text)


def held_out() -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def lexicon_from_labels(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCS) -> Lexicon:
    """Learn from the labelled documents that are not held out, at most ``limit`` of them."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return learn_lexicon((r["text"], r["toxic"]) for r in rows.toLocalIterator())


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and decision for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = lexicon_from_labels(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
