import random

import numpy as np

from boxloom.llm import common


def test_equal_words_and_only_those_share_a_hash(monkeypatch):
    monkeypatch.setattr(common, "HASHED_BYTES", 40)
    rng = random.Random(6)
    texts = [b"", b" \t", *(b"".join(rng.choice([b"a", b"b", b"\xc3\xa9", b" ", b"\n", b"\x1c"]) for _ in range(rng.randint(1, 300))) for _ in range(200)), b"a" * 60, b"a" * 60 + b"b"]
    data, starts, ends, counts = common.split_texts(texts)
    words = [w for t in texts for w in t.split()]
    assert [data[a:b].tobytes() for a, b in zip(starts, ends)] == words
    assert counts.tolist() == [len(t.split()) for t in texts]
    hashes = common.word_hashes(data, starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_gather_repeats_stretches():
    values, lengths = np.arange(10), np.array([3, 0, 5, 2])
    assert common.gather(values, lengths, np.array([2, 1, 0, 2])).tolist() == [3, 4, 5, 6, 7, 0, 1, 2, 3, 4, 5, 6, 7]


def test_window_minima_are_leftmost():
    hashes = np.random.default_rng(1).integers(0, 4, 200).astype(np.uint64) << np.uint64(40)
    expected = [i + int(np.argmin(hashes[i : i + 7])) for i in range(194)]
    assert common.window_minima(hashes, 7).tolist() == expected
