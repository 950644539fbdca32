"""Removing passages of many words that occur more than once in a corpus.

Every word covered by a window of ``length`` words that also starts somewhere
else is removed.  A suffix automaton tells for each place of a text how many of
the words before it also occur in the texts the automaton was built from.  An
automaton over a whole corpus would fit no task, so the reference is sharded:

1. Each window picks one of its shorter word sequences by hash alone, its
   anchor.  Equal windows pick equal anchors, so a window whose anchor occurs
   only once can't repeat.  The others are kept as stretches: neighbouring
   windows with the same anchor.
2. Stretches are dealt to shards by their anchors, equal ones counted and sent
   once.  A shard builds its automata, streams its stretches through them and
   reports windows that occur at least twice.  Windows with one anchor are all
   in one shard, so no match is lost between shards.
3. An anchor may occur so often that its stretches fill no single automaton.
   Its windows are counted by their hashes instead.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import join_counted, slices, split_texts, window_minima, word_hashes, written
from boxloom.llm.suffix_dedup import row_id
from boxloom.session import ship_package

BLOCK_WORDS = 1 << 20
SHARD_WORDS = 1 << 14
#: An anchor with more stretches than this is too frequent for one automaton.
STRETCHES = 1 << 12
SENT_STRETCHES = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All word sequences of the added texts, with the number of places where each one ends."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.places = [0]

    def add(self, words: Iterable[int], times: int = 1) -> None:
        """Add a text that occurs ``times`` times."""
        moves, link, length, places = self.moves, self.link, self.length, self.places
        last = 0
        for word in words:
            at = moves[last].get(word)
            if at is not None:
                state = at if length[at] == length[last] + 1 else self._split(last, word, at)
            else:
                state = len(moves)
                moves.append({})
                length.append(length[last] + 1)
                places.append(0)
                link.append(0)
                while last >= 0 and word not in moves[last]:
                    moves[last][word] = state
                    last = link[last]
                if last >= 0:
                    at = moves[last][word]
                    link[state] = at if length[at] == length[last] + 1 else self._split(last, word, at)
            places[state] += times
            last = state

    def _split(self, last: int, word: int, at: int) -> int:
        """Part the shorter sequences of state ``at`` from the longer ones."""
        state = len(self.moves)
        self.moves.append(dict(self.moves[at]))
        self.length.append(self.length[last] + 1)
        self.places.append(0)
        self.link.append(self.link[at])
        self.link[at] = state
        while last >= 0 and self.moves[last].get(word) == at:
            self.moves[last][word] = state
            last = self.link[last]
        return state

    def finish(self, least: int = 2) -> None:
        """Settle the counts; ``matches`` then reports sequences found at ``least`` places or more."""
        link, length, places = np.array(self.link), np.array(self.length), np.array(self.places)
        by_length = np.argsort(length, kind="stable")
        levels = np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1)
        for level in levels[:0:-1]:
            np.add.at(places, link[level], places[level])
        known = np.zeros(len(link), np.int64)
        for level in levels[1:]:  # the longest sequence that is frequent, of a state whose own are not
            parent = link[level]
            known[level] = np.where(places[parent] >= least, length[parent], known[parent])
        self.frequent, self.shorter = (places >= least).tolist(), known.tolist()

    def matches(self, words: Iterable[int]) -> list[int]:
        """Matching statistics: how many words up to each place form a frequent sequence."""
        moves, link, length = self.moves, self.link, self.length
        frequent, shorter, found = self.frequent, self.shorter, []
        state = reach = 0
        for word in words:
            follow = moves[state].get(word)
            while follow is None and state:
                state = link[state]
                reach = length[state]
                follow = moves[state].get(word)
            if follow is not None:
                state, reach = follow, reach + 1
            found.append(reach if frequent[state] else shorter[state])
        return found


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on, by doubling."""
    value, size = words, 1
    while size < n:
        step = min(size, n - size)
        value = (value[:-step] * _MIX) ^ (value[step:] + np.uint64(step))
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(32)
        size += step
    return value


def anchors(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of texts with ``counts`` words each: first window, end of the windows, and the anchor they share."""
    gram = max(length // 3, 1)
    ends = np.repeat(np.cumsum(counts), counts)
    found = []
    for at in range(0, len(words) - length + 1, BLOCK_WORDS):
        hashes = sequence_hashes(words[at : at + BLOCK_WORDS + length - 1], gram)
        places = window_minima(hashes, length - gram + 1)
        windows = np.arange(at, at + len(places))
        places[windows + length > ends[windows]] = -1  # the window would reach into the next text
        starts = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
        stops, places = np.append(starts[1:], len(places)), places[starts]
        real = places >= 0
        found.append((starts[real] + at, stops[real] + at, hashes[places[real]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _spans(ends: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last number of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(ends) > 1) + 1
    return ends[np.concatenate([[0], cut])].tolist(), ends[np.concatenate([cut - 1, [-1]])].tolist()


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``row_a, row_b, spans``: first and last start of repeated windows, of the texts that have any.

    ``texts`` has columns ``row_a``, ``row_b`` and ``bytes``; rows with equal ids hold equal texts.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                data, begin, end, counts = split_texts(batch.column(2).slice(a, b - a).to_pylist())
                starts, stops, keys = anchors(word_hashes(data, begin, end), counts, length)
                before = np.cumsum(counts) - counts
                text = np.searchsorted(before + counts, starts, "right")
                rows = pa.array(np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(rows, pa.array(x)) for x in (starts - before[text], stops - before[text], keys.view(np.int64))]
                columns = [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["row_a", "row_b", "starts", "stops", "anchors"])

    picked = written(texts.mapInArrow(pick, "row_a long, row_b long, starts array<long>, stops array<long>, anchors array<long>"), "passages")
    total = picked.agg(F.sum(F.size("anchors"))).first()[0] or 0
    counted = picked.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1")
    each = picked.select("row_a", "row_b", F.explode(F.arrays_zip("starts", "stops", "anchors")).alias("s"))
    each = each.select("row_a", "row_b", F.col("s.starts").alias("start"), F.col("s.stops").alias("stop"), F.col("s.anchors").alias("anchor"))
    again = join_counted(each, written(counted, "passages"), ["anchor"], "times", total)
    again = again.groupBy("row_a", "row_b").agg(F.collect_set(F.struct("start", "stop", "anchor", (F.col("times") > STRETCHES).alias("hot"))).alias("s"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        schema = pa.schema([("row_a", pa.int64()), ("row_b", pa.int64()), ("start", pa.int64()), ("anchor", pa.int64()), ("hot", pa.bool_()), ("stretch", pa.binary()), ("words", pa.binary())])
        for batch in batches:
            for a, b in slices(batch.column(2)):
                row_a, row_b, texts, found = (c.slice(a, b - a).to_pylist() for c in batch.columns)
                data, begin, end, counts = split_texts(texts)
                hashes, rows = word_hashes(data, begin, end).tobytes(), []
                for a_, b_, before, some in zip(row_a, row_b, (np.cumsum(counts) - counts).tolist(), found):
                    for s in some:
                        words = hashes[8 * (before + s["start"]) : 8 * (before + s["stop"] + length - 1)]
                        name = xxhash.xxh3_128_digest(words)
                        fresh = name not in sent
                        sent.add(name)
                        rows.append((a_, b_, s["start"], s["anchor"], s["hot"], name, words if fresh else None))
                if len(sent) > SENT_STRETCHES:
                    sent.clear()
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    cut_type = "row_a long, row_b long, start long, anchor long, hot boolean, stretch binary, words binary"
    stretches = written(texts.join(again, ["row_a", "row_b"]).mapInArrow(cut, cut_type), "passages")
    distinct = stretches.groupBy("stretch").agg(F.count("*").alias("times"), F.first("anchor").alias("anchor"), F.first("hot").alias("hot"), F.first("words", ignorenulls=True).alias("words"))
    distinct = written(distinct, "passages")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            automaton, found = SuffixAutomaton(), ([], [], [])
            texts = [np.frombuffer(words, np.int64).tolist() for _, _, words in waiting]
            for (_, times, _), words in zip(waiting, texts):
                automaton.add(words, times)
            automaton.finish()
            for (name, _, _), words in zip(waiting, texts):
                ends = np.flatnonzero(np.array(automaton.matches(words)) >= length)
                if len(ends):
                    for first, last in zip(*_spans(ends - length + 1)):
                        add(found, name, first, last)
            return batch_of(found)

        def add(found: tuple[list, list, list], *row) -> None:
            for column, value in zip(found, row):
                column.append(value)

        def batch_of(found: tuple[list, list, list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found[0], pa.binary()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.int64())], ["stretch", "first", "last"])

        waiting, size = [], 0
        rows = ((anchor, row) for batch in batches for anchor, *row in zip(*(c.to_pylist() for c in batch.columns)))
        alone = ([], [], [])
        for _, group in itertools.groupby(rows, key=lambda r: r[0]):
            group = [row for _, row in group]
            if len(group) == 1 and group[0][1] > 1:  # nothing but copies of one stretch, which repeat as a whole
                add(alone, group[0][0], 0, len(group[0][2]) // 8 - length)
                continue
            waiting += group
            size += sum(len(words) for _, _, words in group) // 8
            if size > SHARD_WORDS:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()
        yield batch_of(alone)

    words = distinct.where("not hot").agg(F.sum(F.octet_length("words")) / 8).first()[0] or 0
    tasks = max(int(words / (1 << 19)), texts.sparkSession.sparkContext.defaultParallelism)
    dealt = distinct.where("not hot").select("anchor", "stretch", "times", "words").repartition(tasks, "anchor").sortWithinPartitions("anchor")
    matched = dealt.mapInArrow(match, "stretch binary, first long, last long")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 8 * length
        for batch in batches:
            for name, times, words in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [xxhash.xxh3_128_digest(words[i : i + width]) for i in range(0, len(words) - width + 8, 8)]
                n = len(hashes)
                yield pa.RecordBatch.from_arrays([pa.array([name] * n, pa.binary()), pa.array(range(n), pa.int64()), pa.array([times] * n, pa.int64()), pa.array(hashes, pa.binary())], ["stretch", "first", "times", "window"])

    single = written(distinct.where("hot").select("stretch", "times", "words").mapInArrow(windows, "stretch binary, first long, times long, window binary"), "passages")
    counted = single.groupBy("window").agg(F.sum("times").alias("places"), F.count("*").alias("rows")).where("places > 1")
    frequent = join_counted(single.drop("times"), counted, ["window"], "rows", single.count())
    found = matched.unionByName(frequent.select("stretch", "first", F.col("first").alias("last")))
    found = found.groupBy("stretch").agg(F.collect_list(F.struct("first", "last")).alias("found")).join(distinct.select("stretch", "times"), "stretch")
    placed = join_counted(stretches.select("row_a", "row_b", "start", "stretch"), written(found, "passages"), ["stretch"], "times", stretches.count())
    moved = placed.select("row_a", "row_b", F.explode("found").alias("f"), "start")
    return moved.groupBy("row_a", "row_b").agg(F.collect_set(F.struct((F.col("start") + F.col("f.first")).alias("first"), (F.col("start") + F.col("f.last")).alias("last"))).alias("spans"))


def without_repeats(docs: DataFrame, *, text: str = "text", length: int = 35, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``n_words``, ``n_removed`` and ``kept_words``.

    ``kept_words`` are the remaining words, joined by single spaces; words are
    what white space separates.  Windows never cross texts, and all are judged
    on the texts as given, so every copy of a passage goes.  Null and empty
    texts have no words; repeated rows count as copies of each other; columns of
    ``docs`` named like the results are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_removed", "kept_words")]
    names = [f"c{i}" for i in range(len(kept))]
    given = docs.select(*row_id(docs), F.coalesce(F.col(f"`{text}`").cast("string").cast("binary"), F.lit(b"")).alias("bytes"), *[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)])
    spans = repeated_stretches(given.select("row_a", "row_b", "bytes"), length)
    joined = given.join(spans, ["row_a", "row_b"], "left").select("bytes", "spans", *names)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                some = batch.slice(a, b - a)
                counts, removed, left = [], [], []
                for data, found in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    words = data.split()
                    counts.append(len(words))
                    if found:
                        gone = np.zeros(len(words) + 1, np.int64)
                        np.add.at(gone, [f["first"] for f in found], 1)
                        np.add.at(gone, [f["last"] + length for f in found], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
                    removed.append(counts[-1] - len(words))
                    left.append(b" ".join(words).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*some.columns[2:], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())], [*names, "n_words", "n_removed", "kept_words"])

    from pyspark.sql.types import LongType, StringType, StructType

    schema = StructType(joined.schema.fields[2:]).add("n_words", LongType()).add("n_removed", LongType()).add("kept_words", StringType())
    return joined.mapInArrow(remove, schema).withColumnsRenamed(dict(zip(names, kept)))
