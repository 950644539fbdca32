"""Language identification with multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import bounded_sample, with_text_results
from boxloom.session import ship_package

FEATURE_BITS = 16
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log-probabilities, one row of 2**FEATURE_BITS per language."""

    languages: tuple[str, ...]
    log_prob: np.ndarray


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that starts at each character, and where each text starts.

    Texts are joined by two line breaks, so even a single character starts a trigram.
    """
    joined = _SEPARATOR.join(t.lower() for t in texts) + _SEPARATOR
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = chars[:-2] * np.uint32(0x9E3779B1)
    mixed ^= chars[1:-1] * np.uint32(0x85EBCA77)
    mixed += chars[2:] * np.uint32(0xC2B2AE3D)
    mixed *= np.uint32(0x27D4EB2F)
    mixed >>= np.uint32(32 - FEATURE_BITS)
    lengths = np.array([len(t.lower()) + len(_SEPARATOR) for t in texts], np.int64)
    return mixed, np.concatenate([[0], np.cumsum(lengths)[:-1]])


def train(labelled: DataFrame, *, text: str = "text", language: str = "lang", key: str = "doc_id", max_rows: int = 10_000, smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams per language over at most about ``max_rows`` rows with text and language.

    Rows with a null text or language teach nothing.  Counting runs on the
    executors; the driver adds up one array per language and task.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = bounded_sample(rows.select(key, text, language), key, max_rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, group in batch.groupby(language):
                buckets, _ = trigram_buckets(group[text].tolist())
                seen = np.bincount(buckets, minlength=1 << FEATURE_BITS)
                counts[name] = counts.get(name, 0) + seen
        if counts:
            yield pd.DataFrame({"language": list(counts), "counts": [c.astype(np.int64).tobytes() for c in counts.values()]})

    total: dict[str, np.ndarray] = {}
    for row in rows.repartition(8).mapInPandas(count, "language string, counts binary").toLocalIterator():
        total[row.language] = total.get(row.language, 0) + np.frombuffer(row.counts, np.int64)
    languages = tuple(sorted(total))
    log_prob = np.zeros((len(languages), 1 << FEATURE_BITS))
    for i, name in enumerate(languages):
        smoothed = total[name] + smoothing
        log_prob[i] = np.log(smoothed / smoothed.sum())
    return LanguageModel(languages, log_prob)


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and posterior probability of each text, with equal priors."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
    if not known or not model.languages:
        return names, scores
    buckets, starts = trigram_buckets([texts[i] for i in known])
    sums = np.stack([np.add.reduceat(row[buckets], starts) for row in model.log_prob], axis=1)
    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
    best = sums.argmax(axis=1)
    scores[known] = odds.max(axis=1) / odds.sum(axis=1)
    for i, k in zip(known, best):
        names[i] = model.languages[k]
    return names, scores


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``lang_pred`` and ``lang_score``.

    Texts that are null or hold no letter, and every text if the model learnt
    no language, get ``und`` and score 0.  Ties go to the language first in
    alphabetical order.  Repeated rows are each answered; columns of ``docs``
    named like the two results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prob))

    def start():
        learnt = LanguageModel(*shared.value)
        return lambda texts: score_texts(learnt, texts)

    return with_text_results(docs, text, keep, "lang_pred string, lang_score double", start)
