"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts somewhere
else is removed.  A suffix array finds all such strings in the text it is built
over, so the corpus is cut into shards, each with its own array:

1. Anchors narrow the text down.  Each window of ``length`` bytes picks one of
   its ``GRAM``-byte strings by hash alone, so equal windows pick equal strings.
   Windows whose pick occurs only once in the corpus can't repeat and are left
   out; nothing else is.
2. The remaining stretches are dealt to shards by their anchors, so that copies
   tend to meet, in pieces of bounded size.  A shard sorts its suffixes by
   repeated doubling (Larsson and Sadakane) and measures the common prefixes of
   neighbours (Kasai), which yields its distinct windows.
3. Windows whose anchor is in several shards may repeat between them.  Sorted
   fingerprints of the distinct ones are exchanged by range and searched by
   bisection, which finds those that several shards hold.

No step gathers the occurrences of one string: a shard names each string once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import window_minima, written
from boxloom.session import ship_package

GRAM = 128
BLOCK_BYTES = 1 << 17
SHARD_BYTES = 1 << 20
KEYS_PER_TASK = 1 << 20
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> np.uint64(32)
    return x


def string_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit hash of the ``length`` >= 8 bytes that start at each position, by doubling."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    value = np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view(np.uint64).ravel()
    value = _mixed(value ^ np.uint64(seed))[: len(data) - 7]
    size = 8
    while size < length:
        step = min(size, length - size)
        value = _mixed((value[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (value[step:] + np.uint64(step)))
        size += step
    return value


def _block_picks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``window_picks`` of less than 2**24 bytes: first window of each run, place of its string, and the string's hash."""
    gram = min(GRAM, max(length // 3, 8))
    hashes = string_hashes(data, gram, 1)
    least = window_minima(hashes, length - gram + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    places = least[starts]
    return starts, places, hashes[places]


def window_picks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of windows that pick the same string: first window of the run, and the string's hash.

    A window picks its string with the smallest 40-bit hash, the leftmost of
    equals.  One run ends where the next begins or at the last window.  The
    smallest hashes are all low, so they are mixed once more: ranges of what is
    returned hold about equal numbers of strings.
    """
    edges = range(0, len(data) - length + 1, BLOCK_BYTES)
    found = [_block_picks(data[a : a + BLOCK_BYTES + length - 1], length) for a in edges]
    starts, places = (np.concatenate([a + x[i] for a, x in zip(edges, found)]) for i in (0, 1))
    fresh = np.concatenate([[True], places[1:] != places[:-1]])  # a run may go on in the next block
    return starts[fresh], _mixed(np.concatenate([x[2] for x in found])[fresh])


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array of at most 2**21 bytes, sorted by the first ``depth`` bytes or more; ties by position.

    Each round sorts only suffixes whose group is not yet settled, by the group
    of the suffix that follows at the sorted depth.
    """
    n = len(data)
    order_bits = np.uint64(21)
    low = np.uint64((1 << 21) - 1)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(4):
        key = key * np.uint64(257) + padded[i : i + n]
    packed = np.sort((key << order_bits) | np.arange(n, dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    head = np.concatenate([[True], (packed[1:] >> order_bits) != (packed[:-1] >> order_bits)])
    group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.zeros(n + depth * 2 + 8, np.int64)  # beyond the end: 0, before all others
    rank[order] = group + 1
    sorted_depth = 4
    while sorted_depth < depth:
        tied = ~head | np.concatenate([~head[1:], [False]])
        places = np.flatnonzero(tied)
        if not len(places):
            break
        members = order[places]
        first = rank[members].astype(np.uint64) - np.uint64(1)
        follow = rank[members + sorted_depth].astype(np.uint64)
        packed = np.sort((first << np.uint64(42)) | (follow << order_bits) | members.astype(np.uint64))
        members = (packed & low).astype(np.int64)
        order[places] = members
        split = packed >> order_bits
        head[places[1:]] = split[1:] != split[:-1]
        group = np.maximum.accumulate(np.where(head[places], places, 0))
        rank[members] = group + 1
        sorted_depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lanes: int = 4096) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``most``.

    Kasai's rule: the suffix one byte later shares at least all but one of those bytes.  It
    needs strictly ordered neighbours; of those that tie over ``most`` bytes it
    holds where the neighbour moves along too.  The text is cut into lanes that
    follow the rule side by side, each comparing eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    width = -(-n // lanes)
    padded = np.concatenate([data, np.zeros(most + 16, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (n + most + 8, 8), (1, 1)).copy().view("<u8").ravel()
    shared = np.zeros(n, np.int64)
    length = np.zeros(-(-n // width), np.int64)
    last = np.full(len(length), -2, np.int64)
    lane_start = np.arange(len(length)) * width
    for step in range(width):
        here = lane_start + step
        here = here[here < n]
        other, reach = before[here], length[: len(here)] - 1
        holds = (other >= 0) & (reach > 0) & ((reach < most - 1) | (other == last[: len(here)] + 1))
        reach[~holds] = 0
        last[: len(here)] = other
        open_ = np.flatnonzero(other >= 0)
        while len(open_):
            a, b = here[open_] + reach[open_], other[open_] + reach[open_]
            differ = words[a] ^ words[b]
            lowest = differ & (~differ + np.uint64(1))
            equal = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3).astype(np.int64)
            reach[open_] += equal
            limit = np.minimum(most, n - np.maximum(here[open_], other[open_]))
            more = (equal == 8) & (reach[open_] < limit)
            reach[open_] = np.minimum(reach[open_], limit)
            open_ = open_[more]
        shared[here] = reach
        length[: len(here)] = reach
    return shared[order]


def _window_starts(lengths: np.ndarray, length: int) -> np.ndarray:
    """Whether a window of ``length`` bytes that starts at each position stays in its stretch."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return np.arange(len(ends)) + length <= ends


def _fingerprints(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the window at each position."""
    blocks = [data[a : a + BLOCK_BYTES + length - 1] for a in range(0, max(len(data) - length + 1, 1), BLOCK_BYTES)]
    return tuple(np.concatenate([string_hashes(b, length, seed) for b in blocks]) for seed in (11, 23))


def distinct_windows(data: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One start for each distinct window of a shard, and which starts hold a window that the shard repeats."""
    again = np.zeros(len(data), bool)
    valid = _window_starts(lengths, length)
    if not valid.any():
        return np.zeros(0, np.int64), again
    order = suffix_ranks(data, length)
    group = np.cumsum(common_prefixes(data, order, length) < length)
    real = valid[order]
    order, group = order[real], group[real]
    same = group[1:] == group[:-1]
    again[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return order[np.concatenate([[True], ~same])], again


def _parts(shard: int, first: np.ndarray, second: np.ndarray, again: np.ndarray, bits: int) -> pd.DataFrame:
    """One row for each range of sorted keys, ranges being numbered by the leading ``bits``."""
    edges = np.searchsorted(first, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, np.int64)
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges, [*edges[1:], len(first)])) if b > a]
    rows = [(i, shard, first[a:b].tobytes(), second[a:b].tobytes(), again[a:b].tobytes()) for i, a, b in spans]
    return pd.DataFrame(rows, columns=["part", "shard", "first", "second", "again"])


PARTS = "part long, shard long, first binary, second binary, again binary"


def _merge(part: pd.DataFrame) -> pd.DataFrame:
    """Of one range of keys: those that several shards hold, or that one shard marks as repeated, by shard."""
    shards = [tuple(np.frombuffer(row[c], t) for c, t in (("first", np.uint64), ("second", np.uint64), ("again", bool))) for _, row in part.iterrows()]
    merged = np.sort(np.concatenate([s[0] for s in shards]))
    shared = merged[1:][merged[1:] == merged[:-1]]
    places = [np.flatnonzero(_found(first, shared)) for first, _, _ in shards]
    a, b = (np.concatenate([s[i][p] for s, p in zip(shards, places)]) for i in (0, 1))
    order = np.lexsort((b, a))
    same = (np.diff(a[order]) == 0) & (np.diff(b[order]) == 0)
    twice = np.zeros(len(order), bool)
    twice[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(order) else False
    rows, done = [], 0
    for shard, (first, second, again), place in zip(part["shard"], shards, places):
        repeated = again.copy()
        repeated[place] |= twice[done : done + len(place)]
        done += len(place)
        if repeated.any():
            rows.append((shard, first[repeated].tobytes(), second[repeated].tobytes()))
    return pd.DataFrame(rows, columns=["shard", "first", "second"])


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``, by bisection."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For all windows of ``texts``: index of the text, first window, end of the windows, and hash of each run."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, hashes = window_picks(data, length)
    stops = np.append(starts[1:], len(data) - length + 1)
    begin = np.cumsum(lengths) - lengths
    found = []
    first = np.searchsorted(begin, starts, "right") - 1
    last = np.searchsorted(begin, stops - 1, "right") - 1
    for text, some in ((first, slice(None)), (last, last > first)):  # a run may reach into the next text
        text, a, b, h = text[some], starts[some], stops[some], hashes[some]
        a, b = np.maximum(a, begin[text]), np.minimum(b, begin[text] + lengths[text] - length + 1)
        real = b > a
        found.append((text[real], (a - begin[text])[real], (b - begin[text])[real], h[real]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _blocks(texts: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with at most about ``most`` bytes, one text at least."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def _shared_keys(shards: DataFrame, keys_of, total: int) -> DataFrame:
    """``(shard, firsts, seconds)``: the keys of each shard that occur more than once in the corpus.

    ``keys_of`` gives a row's distinct keys, sorted by their first half, and marks those
    that the shard itself repeats.  ``total`` bounds the number of keys.
    """
    bits = max(int(total / KEYS_PER_TASK).bit_length(), 3)

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield _parts(row["shard"], *keys_of(row), bits)

    found = shards.mapInPandas(name, PARTS).groupBy("part").applyInPandas(_merge, "shard long, first binary, second binary")
    return found.groupBy("shard").agg(F.collect_list("first").alias("firsts"), F.collect_list("second").alias("seconds"))


def _spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals, as sorted disjoint intervals that don't touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]])) if len(starts) else np.zeros(0, np.int64)
    return starts[fresh], reach[np.append(fresh[1:] - 1, len(starts) - 1)] if len(starts) else fresh


def repeated_strings(docs: DataFrame, *, text: str = "text", length: int = 400) -> DataFrame:
    """Texts that hold a repeated string: ``row_a``, ``row_b`` (see ``row_id``), ``removed``, ``spans``, ``kept``, ``kept_text``.

    ``removed`` counts the bytes covered by strings of ``length`` bytes that
    start at another place too, ``spans`` their maximal runs, and ``kept`` holds
    the remaining bytes; ``kept_text`` lacks characters that a cut leaves
    incomplete.  Matches never cross texts, and overlaps count.  Rows
    without a repeated string (null, empty and short texts among them) are
    absent.  Rows that are equal in every column are copies of each other.
    """
    ship_package(docs.sparkSession)
    given = docs.select(*row_id(docs), F.col(text).cast("string").cast("binary").alias("bytes"))
    given = given.where(F.octet_length("bytes") >= length)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["bytes"].tolist()
            for a, b in _blocks(texts, 32 * BLOCK_BYTES):
                found = []
                for c, d in _blocks(texts[a:b], BLOCK_BYTES):
                    which, starts, stops, hashes = _runs(texts[a + c : a + d], length)
                    found.append((which + c, starts, stops, hashes))
                which, starts, stops, hashes = (np.concatenate(x) for x in zip(*found))
                rows = batch.iloc[a:b]
                yield pd.DataFrame(
                    {
                        "shard": [shard],
                        "rows": [rows[["row_a", "row_b"]].to_numpy(np.int64).tobytes()],
                        "which": [which.astype(np.int32).tobytes()],
                        "starts": [starts.astype(np.int64).tobytes()],
                        "stops": [stops.astype(np.int64).tobytes()],
                        "hashes": [hashes.tobytes()],
                    }
                )
                shard += 1

    picked = written(given.mapInPandas(anchors, "shard long, rows binary, which binary, starts binary, stops binary, hashes binary"), "repeats")

    def anchor_keys(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = np.unique(np.frombuffer(row["hashes"], np.uint64), return_counts=True)
        return keys, np.zeros_like(keys), counts > 1

    n_picked = picked.agg(F.sum(F.octet_length("hashes") / 8)).first()[0] or 0
    common = _shared_keys(picked.select("shard", "hashes"), anchor_keys, n_picked)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                shared = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in row["firsts"]]))
                again = np.flatnonzero(_found(np.frombuffer(row["hashes"], np.uint64), shared))
                which, starts, stops = (np.frombuffer(row[c], t)[again] for c, t in (("which", np.int32), ("starts", np.int64), ("stops", np.int64)))
                order = np.argsort(which, kind="stable")
                which, starts, stops = which[order], starts[order], stops[order]
                texts, first = np.unique(which, return_index=True)
                edges = list(zip(first, [*first[1:], len(which)]))
                merged = [_spans(starts[a:b], stops[a:b]) for a, b in edges]
                ids = np.frombuffer(row["rows"], np.int64).reshape(-1, 2)[texts]
                yield pd.DataFrame({"row_a": ids[:, 0], "row_b": ids[:, 1], "starts": [m[0].tolist() for m in merged], "stops": [m[1].tolist() for m in merged]})

    found = picked.join(common.select("shard", "firsts"), "shard")
    found = found.mapInPandas(stretches, "row_a long, row_b long, starts array<long>, stops array<long>").dropDuplicates(["row_a", "row_b"])
    narrowed = written(given.join(found, ["row_a", "row_b"]), "repeats")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, data, starts, stops in batch[["row_a", "row_b", "bytes", "starts", "stops"]].itertuples(index=False):
                for start, stop in zip(starts, stops):
                    for at in range(start, stop, BLOCK_BYTES):
                        piece = data[at : min(at + BLOCK_BYTES, stop) + length - 1]
                        near = int(window_picks(np.frombuffer(piece, np.uint8), length)[1].min() >> np.uint64(1))
                        rows.append((near, a, b, at, piece))
            yield pd.DataFrame(rows, columns=["near", "row_a", "row_b", "at", "piece"])

    cut = narrowed.mapInPandas(pieces, "near long, row_a long, row_b long, at long, piece binary")
    size = narrowed.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    tasks = max(int(size / (8 * SHARD_BYTES)), docs.sparkSession.sparkContext.defaultParallelism)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            data = batch["piece"].tolist()
            for a, b in _blocks(data, SHARD_BYTES):
                some = batch.iloc[a:b]
                ids = some[["row_a", "row_b", "at"]].to_numpy(np.int64)
                yield pd.DataFrame({"shard": [shard], "ids": [ids.tobytes()], "lengths": [np.array([len(x) for x in data[a:b]], np.int64).tobytes()], "data": [b"".join(data[a:b])]})
                shard += 1

    dealt = cut.repartitionByRange(tasks, "near", "row_a", "row_b", "at").sortWithinPartitions("near")
    sharded = written(dealt.mapInPandas(shards, "shard long, ids binary, lengths binary, data binary"), "repeats")

    def held_anchors(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.unique(window_picks(np.frombuffer(row["data"], np.uint8), length)[1])
        return keys, np.zeros_like(keys), np.zeros(len(keys), bool)

    crossing = _shared_keys(sharded.select("shard", "data"), held_anchors, n_picked).select("shard", "firsts")

    def sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                data, lengths = np.frombuffer(row["data"], np.uint8), np.frombuffer(row["lengths"], np.int64)
                starts, again = distinct_windows(data, lengths, length)
                keys = [np.zeros(0, np.uint64)] * 2
                if row["firsts"] is not None:  # some windows may be in other shards too
                    runs, hashes = window_picks(data, length)
                    elsewhere = _found(hashes, np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in row["firsts"]])))
                    starts = starts[elsewhere[np.searchsorted(runs, starts, "right") - 1]]
                    keys = [h[starts] for h in _fingerprints(data, length)]
                    order = np.argsort(keys[0], kind="stable")
                    keys = [k[order] for k in keys]
                yield pd.DataFrame({"shard": [row["shard"]], "again": [np.packbits(again).tobytes()], "first": [keys[0].tobytes()], "second": [keys[1].tobytes()]})

    windows = written(sharded.select("shard", "lengths", "data").join(crossing, "shard", "left").mapInPandas(sort_shards, "shard long, again binary, first binary, second binary"), "repeats")

    def window_keys(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, second = (np.frombuffer(row[c], np.uint64) for c in ("first", "second"))
        return first, second, np.zeros(len(first), bool)

    n_windows = windows.agg(F.sum(F.octet_length("first") / 8)).first()[0] or 0
    shared = _shared_keys(windows.select("shard", "first", "second"), window_keys, n_windows)
    shared = windows.select("shard", "again").join(shared, "shard", "left")

    def covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                data, lengths = np.frombuffer(row["data"], np.uint8), np.frombuffer(row["lengths"], np.int64)
                hit = np.unpackbits(np.frombuffer(row["again"], np.uint8), count=len(data)).astype(bool)
                if row["firsts"] is not None:
                    known, check = (np.concatenate([np.frombuffer(x, np.uint64) for x in row[c]]) for c in ("firsts", "seconds"))
                    order = np.argsort(known, kind="stable")
                    known, check = known[order], check[order]
                    first, second = _fingerprints(data, length)
                    place = np.minimum(np.searchsorted(known, first), len(known) - 1)
                    hit[: len(first)] |= (known[place] == first) & (check[place] == second)
                hit &= _window_starts(lengths, length)
                begin = np.cumsum(lengths) - lengths
                starts = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1]]))
                stops = np.flatnonzero(hit & ~np.concatenate([hit[1:], [False]])) + length
                which = np.searchsorted(begin, starts, "right") - 1
                ids = np.frombuffer(row["ids"], np.int64).reshape(-1, 3)[which]
                move = ids[:, 2] - begin[which]
                yield pd.DataFrame({"row_a": ids[:, 0], "row_b": ids[:, 1], "start": starts + move, "stop": stops + move})

    repeats = sharded.join(shared, "shard").mapInPandas(covered, "row_a long, row_b long, start long, stop long")
    repeats = repeats.groupBy("row_a", "row_b").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, data, starts, stops in batch[["row_a", "row_b", "bytes", "starts", "stops"]].itertuples(index=False):
                starts, stops = _spans(np.asarray(starts), np.asarray(stops))
                left = [data[x:y] for x, y in zip([0, *stops], [*starts, len(data)])]
                kept = b"".join(left)
                rows.append((a, b, len(data) - len(kept), len(starts), kept, "".join(x.decode("utf-8", "ignore") for x in left)))
            yield pd.DataFrame(rows, columns=["row_a", "row_b", "removed", "spans", "kept", "kept_text"])

    whole = narrowed.select("row_a", "row_b", "bytes").dropDuplicates(["row_a", "row_b"])
    return whole.join(repeats, ["row_a", "row_b"]).mapInPandas(removed, "row_a long, row_b long, removed long, spans long, kept binary, kept_text string")


def row_id(docs: DataFrame) -> list[Column]:
    """Two hashes over all columns, which name a row; equal rows share them."""
    return [F.xxhash64(F.lit(i), *[F.col(f"`{c}`") for c in docs.columns]).alias(name) for i, name in enumerate(("row_a", "row_b"))]
