"""Aligning the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model; both cover a
space and the text.  Where a token of A and a token of B end at the same byte, a
group ends: its tokens of A and of B spell the same bytes.  The two last tokens
of a group are linked.

The ends of each side are one ascending list.  The shorter list drives a
galloping search through the longer one; the places of common ends cut both
lists into groups, and the distances between them are the groups' sizes.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import distinct_words, gather, join_counted, with_text_results, written

#: How the byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 200_000
PART_WORDS = 1 << 18


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for the letters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Encodes words with both tokenizers and knows the bytes of each token."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        model = json.loads(byte_bpe)["model"]
        letters, vocab = byte_letters(), model["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        order = dict.fromkeys([t for t in vocab if len(t) == 1 and t in letters] + merged)
        ranks = {as_bytes(t): i for i, t in enumerate(order)}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ids_a = np.array([vocab[t] for t in order], np.uint32)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.sizes_a = np.zeros(int(self.ids_a.max()) + 1, np.int64)
        self.sizes_a[self.ids_a] = [len(t) for t in ranks]
        self.sizes_b = np.array([len(t) for t in self.bytes_b], np.int64)
        self.by_word = not any(re.search("[^▁]▁", n) for n in names)
        self.known: dict[bytes, tuple[bytes, bytes] | None] = {}

    def encode(self, words: list[bytes]) -> list[tuple[bytes, bytes] | None]:
        """Ids of A and B as 32-bit numbers, end to end; None if tokens of either side don't spell the word."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        texts = [w.decode() for w in new]
        for word, text, b in zip(new, texts, self.pieces.encode(texts, num_threads=1)):
            a = self.bpe.encode_ordinary(" " + text)
            same = b"".join([self.bytes_b[i] for i in b]) == b" " + word == self.bpe.decode_bytes(a)
            self.known[word] = (self.ids_a[a].tobytes(), np.array(b, np.uint32).tobytes()) if same else None
        return [self.known[w] for w in words]


def lone_spaces(data: np.ndarray) -> np.ndarray:
    """Places of spaces between two characters that aren't white space; no token of either side reaches across one.

    Some characters of three bytes are white space, so those from U+1000 to U+3FFF all count as such.
    """
    padded = np.concatenate([np.full(3, 0x20, np.uint8), data, np.full(2, 0x20, np.uint8)])
    at = np.flatnonzero(data == 0x20) + 3
    before, second, third, after, next_ = (padded[at + k] for k in (-1, -2, -3, 1, 2))
    wide = lambda lead: (lead >= 0xE1) & (lead <= 0xE3)
    narrow = lambda lead, last: (lead == 0xC2) & ((last == 0x85) | (last == 0xA0))
    blank = lambda byte: (byte == 0x20) | (byte >= 9) & (byte <= 13)
    spaces = blank(before) | blank(after) | wide(third) & (second >= 0x80) & (before >= 0x80) | wide(after) | narrow(second, before) | narrow(after, next_)
    return at[~spaces] - 3


def common_ends(shorter: np.ndarray, longer: np.ndarray, stretch: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists at which both hold the same number.

    Each stretch of ``shorter`` gallops through ``longer`` on its own, all of them side by side:
    from where the last number was found, steps double until they pass the next one, and
    bisection of the last step finds it.
    """
    n, most = len(shorter), len(longer)
    found = np.full(n, most, np.int64)
    first = np.arange(0, n, stretch)
    at = np.searchsorted(longer, shorter[first])
    for step in range(min(stretch, n)):
        here = first[first + step < n] + step
        wanted, low = shorter[here], at[: len(here)]
        high, leap = low.copy(), 1
        ahead = np.flatnonzero((high < most) & (longer[np.minimum(high, most - 1)] < wanted))
        while len(ahead):
            low[ahead] = high[ahead] + 1
            high[ahead] = np.minimum(high[ahead] + leap, most)
            leap *= 2
            ahead = ahead[(high[ahead] < most) & (longer[np.minimum(high[ahead], most - 1)] < wanted[ahead])]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            less = longer[middle] < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        found[here] = low
        at[: len(here)] = low
    same = np.flatnonzero((found < most) & (longer[np.minimum(found, most - 1)] == shorter))
    return same, found[same]


def _digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal text of each number below ``count`` in eight bytes, and its bits."""
    text = [str(i).encode() for i in range(count)]
    return np.array(text, "S8").view("<u8"), np.array([8 * len(t) for t in text], np.uint64)


class Aligner:
    """Aligns texts; see ``align`` for the results."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.digits, self.bits = _digits(max(len(vocabularies.sizes_a), len(vocabularies.sizes_b)))

    def _cells(self, ids: np.ndarray, ends: np.ndarray, inner: str, last: str) -> np.ndarray:
        """Each id followed by a separator, ``last`` where a group ends."""
        marks = np.full(len(ids), ord(inner), np.uint64)
        marks[ends] = ord(last)
        return self.digits[ids] | (marks << self.bits[ids])

    def aligned(self, known: list[tuple[bytes, bytes]], which: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes], list[np.ndarray]]:
        """For texts of ``counts`` words each: tokens of A and B, groups, their text and their links."""
        v, sides = self.vocabularies, []
        stops = np.cumsum(counts)
        for side, sizes in ((0, v.sizes_a), (1, v.sizes_b)):
            lengths = np.array([len(k[side]) // 4 for k in known])
            ids = gather(np.frombuffer(b"".join([k[side] for k in known]), np.uint32), lengths, which)
            sides.append((ids, np.cumsum(sizes[ids]), np.append(0, np.cumsum(lengths[which]))[stops]))
        (a, ends_a, stops_a), (b, ends_b, stops_b) = sides
        if len(a) <= len(b):
            in_a, in_b = common_ends(ends_a, ends_b)
        else:
            in_b, in_a = common_ends(ends_b, ends_a)
        sizes_a, sizes_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
        cells = np.empty(len(a) + len(b), np.uint64)
        cells[np.arange(len(a)) + np.repeat(in_b - sizes_b + 1, sizes_a)] = self._cells(a, in_a, ",", "|")
        cells[np.arange(len(b)) + np.repeat(in_a + 1, sizes_b)] = self._cells(b, in_b, ",", ";")
        letters = cells.view(np.uint8)
        filled = letters != 0
        text = letters[filled].tobytes()
        cuts = np.append(0, np.cumsum(filled.reshape(-1, 8).sum(axis=1)))[np.append(0, stops_a + stops_b)]
        links = (a[in_a].astype(np.int64) << 32) | b[in_b]
        groups = np.searchsorted(in_a, stops_a)
        return (
            np.diff(stops_a, prepend=0),
            np.diff(stops_b, prepend=0),
            np.diff(groups, prepend=0),
            [text[x : max(y - 1, x)] for x, y in zip(cuts, cuts[1:])],
            np.split(links, groups[:-1]),
        )

    def __call__(self, texts: list[str | None]) -> list:
        texts = [(t or "").encode() for t in texts]
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        stops = np.cumsum(sizes + 1) - 1
        spaces = lone_spaces(data) if self.vocabularies.by_word else np.zeros(0, np.int64)
        ends = np.sort(np.concatenate([spaces, stops]))
        starts = np.append(0, ends[:-1] + 1)
        of = np.searchsorted(stops, ends)
        words, which = distinct_words(data, starts, ends)
        known = self.vocabularies.encode(words)
        unlike = np.array([k is None for k in known])[which]
        left_out = np.isin(of, of[unlike]) | (sizes[of] == 0)
        of, which = of[~left_out], which[~left_out]
        known = [k or (b"", b"") for k in known]
        counts = np.zeros((3, len(texts)), np.int64)
        groups, links = [[] for _ in texts], []
        for at in range(0, len(of), PART_WORDS):  # a text may be cut between words, where a group ends anyway
            inside, words_of = np.unique(of[at : at + PART_WORDS], return_counts=True)
            n_a, n_b, n_groups, text, linked = self.aligned(known, which[at : at + PART_WORDS], words_of)
            counts[:, inside] += [n_a, n_b, n_groups]
            links += linked
            for i, t in zip(inside, text):
                groups[i].append(t)
        ends = np.append(0, np.cumsum(counts[2])).astype(np.int32)
        linked = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links) if links else [], pa.int64()))
        return [*counts, [b";".join(g).decode() for g in groups], linked]


def align(docs: DataFrame, byte_bpe_file: str, piece_file: str, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``groups`` lists the ids of A and B in each group as ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds one number per group: the last id of A times 2**32 plus the
    last id of B.  Texts that are null or empty, or that the tokens of a side
    don't spell byte for byte, have no tokens.  Repeated rows are each aligned;
    columns of ``docs`` named like the results are replaced.  Both files are
    read where this runs and sent to the executors.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        sources = context.broadcast((a.read(), b.read()))
    return with_text_results(docs, text, keep, "n_a long, n_b long, n_groups long, groups string, links array<long>", lambda: Aligner(Vocabularies(*sources.value)))


def link_scores(aligned: DataFrame, key: str) -> DataFrame:
    """``key, n_links, n_best, count_sum`` of rows with links.

    A link counts as often as the corpus links its two ids; it is among the best
    if no other id of A is linked to its id of B more often.  ``key`` names a row
    of ``aligned``, which is read several times and should be a written table.
    """
    links = aligned.select(key, F.explode("links").alias("link"))
    counted = links.groupBy("link").agg(F.count("*").alias("times"))
    b = F.col("link").bitwiseAND(0xFFFFFFFF)
    most = counted.groupBy(b.alias("b")).agg(F.max("times").alias("most"))  # one row per id of B
    judged = counted.withColumn("b", b).join(F.broadcast(most), "b").select("link", "times", (F.col("times") == F.col("most")).cast("long").alias("best"))
    found = join_counted(links, written(judged, "alignment"), ["link"], "times", links.count())
    return found.groupBy(key).agg(F.count("*").alias("n_links"), F.sum("best").alias("n_best"), F.sum("times").alias("count_sum"))
