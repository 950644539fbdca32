import collections

import numpy as np
import pytest

from boxloom.llm import suffix_dedup
from tests.llm.helpers import documents, noise


def brute(texts, length):
    """Removed flags per byte, from counting every string."""
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    flags = []
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        flags.append(gone)
    return flags


@pytest.mark.parametrize("length", [8, 21, 60])
def test_suffixes_are_sorted_and_prefixes_measured(length):
    rng = np.random.default_rng(length)
    for letters in (1, 2, 4):
        data = rng.integers(97, 97 + letters, 700).astype(np.uint8)
        data[400:] = data[:300]
        order = suffix_dedup.suffix_ranks(data, length)
        starts = [data.tobytes()[i : i + length] for i in order]
        assert starts == sorted(starts)
        shared = suffix_dedup.common_prefixes(data, order, length, lanes=9)
        for a, b, n in zip(starts, starts[1:], shared[1:]):
            assert a[:n] == b[:n] and (n in (len(a), len(b)) or a[n] != b[n])


def test_anchors_spread_evenly_over_ranges():
    data = np.random.default_rng(1).integers(97, 123, 1 << 20).astype(np.uint8)
    hashes = suffix_dedup.window_picks(data, 400)[1]
    found = np.bincount((hashes >> np.uint64(61)).astype(np.int64), minlength=8)
    assert found.min() > 0.8 * len(hashes) / 8 and found.max() < 1.2 * len(hashes) / 8


def test_anchors_of_a_long_text_are_those_of_its_parts():
    data = np.random.default_rng(2).integers(97, 123, (1 << 24) + 50_000).astype(np.uint8)
    starts, hashes = suffix_dedup.window_picks(data, 400)
    tail = (1 << 24) - 1000
    expected, same = suffix_dedup.window_picks(data[tail:], 400)
    inside = starts > tail
    assert np.array_equal(starts[inside], expected[1:] + tail) and np.array_equal(hashes[inside], same[1:])


def test_removes_a_passage_beyond_16_mib_of_a_text(spark):
    rng = np.random.default_rng(3)
    text = lambda n: rng.integers(97, 123, n).astype(np.uint8).tobytes().decode()
    passage = text(700)
    docs = documents(spark, [(1, text((1 << 24) + 5000) + passage + text(500)), (2, text(300) + passage)])
    assert [r.removed for r in suffix_dedup.repeated_strings(docs).select("removed").collect()] == [700, 700]


def test_removes_what_repeats_and_nothing_else(spark):
    passage = noise("passage", 40)
    rows = [
        (0, None),
        (1, ""),
        (2, "short"),
        (3, noise(3, 300)),
        (4, noise(4, 90) + passage + noise(41, 50)),
        (5, passage + noise(5, 20)),
        (6, noise(6, 200)),
        (7, noise(6, 200)),  # a whole copy
        (8, "é" * 150),  # repeats within itself, at overlapping places
        (9, noise(9, 200)),
        (9, noise(9, 200)),  # a repeated row
        (None, noise(10, 60) + "ü" + passage[:130]),
    ]
    docs = documents(spark, rows)
    named = docs.select("*", *suffix_dedup.row_id(docs))
    found = named.join(suffix_dedup.repeated_strings(docs, length=100), ["row_a", "row_b"], "left").collect()
    texts = [(r[1] or "").encode() for r in rows]
    expected = sorted((str(r[0]), t, bytes(c for c, f in zip(t, gone) if not f), sum(gone)) for r, t, gone in zip(rows, texts, brute(texts, 100)))
    actual = sorted((str(r.doc_id), (r.text or "").encode(), (r.text or "").encode() if r.kept is None else bytes(r.kept), r.removed or 0) for r in found)
    assert actual == expected


def test_an_empty_table_has_no_repeats(spark):
    assert suffix_dedup.repeated_strings(documents(spark, [])).count() == 0
