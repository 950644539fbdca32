import collections
import random

import pytest

from boxloom.llm import word_dedup
from tests.llm.helpers import documents, noise


def brute(texts, length):
    """Kept words of each text, from counting every window."""
    words = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = collections.Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    kept = []
    for w in words:
        gone = {i + j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(length)}
        kept.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return kept


def test_matching_statistics_equal_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        texts = [[rng.randint(0, 2) for _ in range(rng.randint(0, 30))] for _ in range(4)]
        times = [rng.randint(1, 2) for _ in texts]
        automaton = word_dedup.SuffixAutomaton()
        for text, n in zip(texts, times):
            automaton.add(text, n)
        automaton.finish()
        places = lambda part: sum(n * sum(t[i : i + len(part)] == part for i in range(len(t) - len(part) + 1)) for t, n in zip(texts, times))
        for text in (texts[0], [rng.randint(0, 3) for _ in range(30)]):
            expected = [max(k for k in range(i + 2) if k == 0 or places(text[i + 1 - k : i + 1]) > 1) for i in range(len(text))]
            assert automaton.matches(text) == expected


@pytest.mark.parametrize("most", [word_dedup.STRETCHES, 2])
def test_removes_every_copy_of_a_passage_and_nothing_else(spark, monkeypatch, most):
    monkeypatch.setattr(word_dedup, "STRETCHES", most)
    passage, other = noise("passage", 14), noise("other", 9)
    texts = [None, "", " \n", "short", noise(1, 80), noise(2, 30) + " " + passage + " " + noise(3, 30), passage + "\t" + noise(4, 20)]
    texts += [noise(5, 60), noise(5, 60), noise(5, 60) + " more", "la " * 50, noise(6, 9) + " " + other, other + " " + noise(7, 25), noise(8, 20) + "\x1cé " + passage[:60]]
    texts += [noise(9, 5) + " " + passage + " " + noise(i, 12) for i in range(20, 30)]
    rows = [*enumerate(texts), (7, texts[7]), (None, passage)]
    docs = documents(spark, rows).withColumnRenamed("source", "n_words").withColumnRenamed("lang", "spans")
    found = word_dedup.without_repeats(docs, length=10).collect()
    expected = sorted((str(i), t or "", *k) for (i, t), k in zip(rows, brute([t for _, t in rows], 10)))
    assert sorted((str(r.doc_id), r.text or "", r.n_words, r.n_removed, r.kept_words) for r in found) == expected


def test_an_empty_table_stays_empty(spark):
    assert word_dedup.without_repeats(documents(spark, [])).count() == 0
