"""BPE encoding and decoding of whole texts, with long unsplit runs encoded as a tree.

A tokenizer cuts a text into pieces and merges only inside a piece.  Most pieces
are words, whose ids are remembered.  A run of letters without any break (a long
line in a script without spaces, or an encoded blob) is one huge piece: it is
halved until the parts are short, the parts are encoded as one parallel batch,
and neighbours are joined by encoding a growing window around each cut.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from boxloom.llm.common import distinct_words, gather, split_texts, with_text_results

PART = 2048
KNOWN_WORDS = 300_000

#: Id, start and end of each token, with offsets in the whole piece.
Tokens = list[tuple[int, int, int]]


class Encoder:
    """Encodes texts as ``tokenizer`` does without added special tokens, truncation or padding."""

    def __init__(self, source: str, part: int = PART):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = Tokenizer(self.tokenizer.model)  # merges only: its input is one piece
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.part = part
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab().items()}
        self.known: dict[bytes, tuple[bytes, bytes]] = {}  # ids as 32-bit numbers, end to end, and their text
        probe = "Ab  c\n\td 1"
        self.by_word = self._whole(probe) == [i for w in probe.split() for i in self._whole(w)]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null texts."""
        return self.encode_and_decode(texts, False)[0]

    def encode_and_decode(self, texts: list[str | None], decoded: bool = True) -> tuple[list[np.ndarray], pa.Array | list[str] | None]:
        """Ids of each text and, if ``decoded``, what they decode to."""
        if not self.by_word:  # white space is part of the tokens
            whole = (self._long(t) if len(t or "") > 2 * self.part else self._whole(t or "") for t in texts)
            ids = [np.array(i, np.int32) for i in whole]
            return ids, self.decode(ids) if decoded else None
        data, starts, ends, counts = split_texts([(t or "").encode() for t in texts])
        words, which = distinct_words(data, starts, ends)
        known = self._learnt(words)
        lengths = np.array([len(ids) // 4 for ids, _ in known], np.int64)
        ids = gather(np.frombuffer(b"".join([ids for ids, _ in known]), np.int32), lengths, which)
        stops = np.cumsum(counts)
        ids = np.split(ids, np.append(0, np.cumsum(lengths[which]))[stops][:-1])
        if not decoded or self.tokenizer.decoder is not None:
            return ids, self.decode(ids) if decoded else None
        sizes = np.array([len(text) for _, text in known], np.int64)
        text = gather(np.frombuffer(b"".join([text for _, text in known]), np.uint8), sizes, which)
        stops = np.append(0, np.cumsum(sizes[which]))[stops]
        filled = np.diff(stops, prepend=0) > 0
        text = np.delete(text, stops[filled] - 1)  # the space behind the last token of a text
        offsets = np.append(0, stops - np.cumsum(filled)).astype(np.int32)
        return ids, pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(text))

    def _learnt(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Ids of each word and their text, a space behind each token; remembered."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w.decode() for w in words if w not in self.known]
        short = [w for w in new if len(w) <= 2 * self.part]
        found = {w: x.ids for w, x in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False))}
        for w in new:
            ids = found[w] if w in found else self._long(w)
            self.known[w.encode()] = np.array(ids, np.int32).tobytes(), "".join([self.tokens[i] + " " for i in ids]).encode()
        return [self.known[w] for w in words]

    def _long(self, text: str) -> list[int]:
        """Ids of a long text, each of its pieces encoded on its own."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or any(t in text for t in self.special):
            return self._whole(text)
        pieces = [p for p, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]
        short = iter(self.merger.encode_batch_fast([p for p in pieces if len(p) <= 2 * self.part], add_special_tokens=False))
        return [i for p in pieces for i in (next(short).ids if len(p) <= 2 * self.part else self.unsplit(p))]

    def _merged(self, piece: str, spans: list[tuple[int, int]]) -> list[Tokens]:
        found = self.merger.encode_batch([piece[a:b] for a, b in spans], add_special_tokens=False)
        return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets)] for x, (a, _) in zip(found, spans)]

    def unsplit(self, piece: str) -> list[int]:
        """Ids of one long piece: parts encoded in parallel, then joined two by two."""
        cuts = list(range(0, len(piece), self.part))
        sides = self._merged(piece, list(zip(cuts, [*cuts[1:], len(piece)])))
        while len(sides) > 1:
            joined = [self._join(piece, a, b) for a, b in zip(sides[::2], sides[1::2])]
            sides = joined + sides[2 * len(joined) :]
        return [t[0] for t in sides[0]]

    def _join(self, piece: str, left: Tokens, right: Tokens) -> Tokens:
        """Both sides as one encoding, from a window that shares a token with each.

        Tokens next to each other in one encoding stay valid neighbours in any
        other, so an encoding may change over at a token that both contain.
        The token at a cut edge doesn't count, since the cut may have made it.
        """
        start, cut, end = left[0][1], right[0][1], right[-1][2]
        places_left = {t: i for i, t in enumerate(left[:-1])}
        places_right = {t: i for i, t in enumerate(right) if i}
        reach = 16
        while True:
            a, b = max(start, cut - reach), min(end, cut + reach)
            window = self._merged(piece, [(a, b)])[0]
            inside = range(a > start, len(window) - (b < end))
            first = next((k for k in inside if window[k] in places_left), None) if a > start else 0
            last = next((k for k in reversed(inside) if window[k] in places_right), None) if b < end else len(window) - 1
            if first is not None and last is not None and first <= last:
                head = left[: places_left[window[first]]] if a > start else []
                tail = right[places_right[window[last]] + 1 :] if b < end else []
                return head + window[first : last + 1] + tail
            reach *= 2

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        if self.tokenizer.decoder is None:  # then tokens are set apart by a space
            return [" ".join(map(self.tokens.__getitem__, x.tolist())) for x in ids]
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@functools.lru_cache(maxsize=1)
def _shared_encoder(source: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that it remembers words between them."""
    return Encoder(source)


def encode(docs: DataFrame, tokenizer_file: str, *, text: str = "text", keep: list[str] | None = None, decode: bool = True) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``token_ids`` and, if ``decode``, ``decoded``.

    Both equal what the tokenizer itself makes of the whole text.  Null and
    empty texts have no ids and decode to an empty text; repeated rows are each
    encoded; columns of ``docs`` named like the results are replaced.
    ``tokenizer_file`` is read where this runs and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        encoder = _shared_encoder(source.value)

        def encoded(texts: list[str | None]) -> list:
            ids, texts = encoder.encode_and_decode(texts, decode)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids)), *([texts] if decode else [])]

        return encoded

    return with_text_results(docs, text, keep, "token_ids array<int>" + ", decoded string" * decode, start)
