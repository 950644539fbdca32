"""A toxicity classifier that is indifferent to which group a text mentions.

Logistic regression over the words of a text.  For labelled texts that mention
a group, a second copy mentions another group instead; training penalises any
difference between the two scores, so that group names themselves carry no
weight and neutral mentions are not flagged.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import bounded_sample, with_text_results
from boxloom.session import ship_package

FEATURE_BITS = 20
STEM = 6
KNOWN_WORDS = 300_000
_WORD = re.compile(r"\w+")

#: Names of groups that may stand for one another, by language.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees", "gays", "lesbians", "asians", "africans", "europeans"),
    ("woman", "man", "muslim", "christian", "jew", "hindu", "atheist", "immigrant", "refugee", "gay", "lesbian", "asian", "african", "european"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "schwule", "lesben", "asiaten", "afrikaner"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "lesbiennes", "asiatiques", "africains"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "homosexuales", "lesbianas", "asiáticos", "africanos"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per word bucket and the intercept."""

    weights: np.ndarray
    bias: float


def word_buckets(word: str) -> tuple[int, int]:
    """Buckets of the word itself and of its first letters, which inflected forms share."""
    mask = (1 << FEATURE_BITS) - 1
    return zlib.crc32(word.encode()) & mask, zlib.crc32(b"^" + word[:STEM].encode()) & mask


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str] | None:
    """The words with every group name replaced by the next one of its row; None if there is none."""
    other = {row[i]: row[(i + 1) % len(row)] for row in terms for i in range(len(row))}
    if other.keys().isdisjoint(words):
        return None
    return {other.get(w, w) for w in words}


def _buckets(words: set[str]) -> bytes:
    return np.array([b for w in words for b in word_buckets(w)], np.int32).tobytes()


def _matrix(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(b, np.int32) for b in blobs]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return rows, np.concatenate(parts) if parts else np.zeros(0, np.int32)


def fit(blobs: list[bytes], labels: np.ndarray, pairs: list[tuple[int, bytes]], *, steps: int = 150, l2: float = 1e-3, indifference: float = 0.1) -> ToxicityModel:
    """Minimise weighted log loss + L2 + ``indifference`` x squared change of the log-odds in swapped copies.

    Each word bucket enters scaled by its squared log-count ratio between the
    classes, so that the many words both classes use stay near weight 0.
    Log-odds, unlike probabilities, also tell copies apart that an insult makes
    toxic either way.
    """
    size, n = 1 << FEATURE_BITS, len(blobs)
    if not n or labels.min() == labels.max():
        share = float(labels.mean()) if n else 0.0
        return ToxicityModel(np.zeros(size, np.float32), 20.0 * share - 10.0)
    rows, cols = _matrix(blobs)
    toxic, clean = (np.bincount(cols[labels[rows] == c], minlength=size) for c in (1, 0))
    used = toxic + clean >= 3
    rows, cols = rows[used[cols]], cols[used[cols]]
    ids, cols = np.unique(cols, return_inverse=True)
    ratio = np.log((toxic[ids] + 0.5) / (labels.sum() + 1)) - np.log((clean[ids] + 0.5) / ((1 - labels).sum() + 1))
    scale = np.sign(ratio) * ratio**2
    place = np.full(size, -1)
    place[ids] = np.arange(len(ids))
    own = np.array([i for i, _ in pairs], np.int64)
    pair_rows, pair_cols = _matrix([b for _, b in pairs])
    pair_cols = place[pair_cols]
    pair_rows, pair_cols = pair_rows[pair_cols >= 0], pair_cols[pair_cols >= 0]
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / n

    w, b = np.zeros(len(ids)), 0.0
    first, second = np.zeros(len(ids) + 1), np.zeros(len(ids) + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(rows, (w * scale)[cols], n) + b
        push = weight * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        if len(own):
            change = odds[own] - np.bincount(pair_rows, (w * scale)[pair_cols], len(own)) - b
            pull = 2 * indifference * change / len(own)
            push += np.bincount(own, pull, n)
        grad, grad_b = np.bincount(cols, push[rows], len(ids)) * scale + l2 * w, push.sum()
        if len(own):
            grad -= np.bincount(pair_cols, pull[pair_rows], len(ids)) * scale
            grad_b -= pull.sum()
        both = np.append(grad, grad_b)
        first, second = 0.9 * first + 0.1 * both, 0.999 * second + 0.001 * both**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(size, np.float32)
    weights[ids] = w * scale
    return ToxicityModel(weights, float(b))


def train(labelled: DataFrame, *, text: str = "text", label: str = "toxic", key: str = "doc_id", max_rows: int = 8_000, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most about ``max_rows`` rows with a 0 or 1 label; a null text counts as empty.

    The driver receives hashed words only.  With no rows every score is near
    0, with one class only near that class.
    """
    ship_package(labelled.sparkSession)
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)).select(key, text, label), key, max_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(t) for t in batch[text]]
            others = [swapped(w, terms) for w in words]
            yield pd.DataFrame({"label": batch[label].astype("int32"), "words": [_buckets(w) for w in words], "other": [None if o is None else _buckets(o) for o in others]})

    found = rows.mapInPandas(features, "label int, words binary, other binary").collect()
    found.sort(key=lambda r: (r.label, bytes(r.words)))
    pairs = [(i, r.other) for i, r in enumerate(found) if r.other is not None]
    return fit([r.words for r in found], np.array([r.label for r in found], float), pairs)


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``toxicity``, from 0 to 1.

    The whole text counts; null and empty texts get the intercept's score.
    Equal texts score alike, and a column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def start():
        weights, bias = shared.value
        known: dict[str, float] = {}

        def scores(texts: list[str | None]) -> list[np.ndarray]:
            if len(known) > KNOWN_WORDS:
                known.clear()
            sums = np.empty(len(texts))
            for i, value in enumerate(texts):
                words = words_of(value)
                for w in words.difference(known):
                    a, b = word_buckets(w)
                    known[w] = float(weights[a] + weights[b])
                sums[i] = math.fsum(map(known.__getitem__, words))
            return [1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))]

        return scores

    return with_text_results(docs, text, keep, "toxicity double", start)
