"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found through pivotal grams:

1. The letter pairs of a word are ordered by how many words hold them, rarest
   first.  Its prefix is the shortest start of that order with two pairs that
   don't overlap; dynamic programming picks the rarest such two as pivots.
2. One edit leaves one of two disjoint pivots whole.  So of two near words, one
   has a pivot that the other has in its prefix, at the same place from the
   start if the edit is behind it, else at the same place from the end.
3. The edit is then on one known side of the pivot, in the nearer or the farther
   half of what lies there, and everything else is equal.  Words therefore meet
   only if they share the pivot and that remainder; the distance is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import distinct_words, slices, split_texts, written
from boxloom.session import ship_package

#: Letters of words, as Latin-1 bytes: A to Z, a to z and everything from U+00C0 to U+00FF.
LETTERS = bytes(c if chr(c).isascii() and chr(c).isalpha() or c >= 0xC0 else 0x20 for c in range(256))


def count_words(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``word, n`` for every run of Latin letters (U+00C0 to U+00FF included) in the texts.

    Only A to Z are lower-cased.  Null and empty texts have no words; repeated rows count again.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                texts = "\n".join(t for t in batch.column(0).slice(a, b - a).to_pylist() if t)
                data, starts, ends, _ = split_texts([texts.encode("latin-1", "replace").translate(LETTERS).lower()])
                words, which = distinct_words(data, starts, ends)
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array(np.bincount(which, minlength=len(words)), pa.int64())], ["word", "n"])

    found = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def rarest_disjoint(places: Sequence[int], costs: Sequence[int]) -> tuple[int, int] | None:
    """The two places of letter pairs, at least two apart, with the smallest total cost.

    ``places`` ascend.  The best single pair up to each place is carried along,
    and each pair is joined to the best one that ends before it.
    """
    found, least = None, math.inf
    best, best_cost, behind = None, math.inf, 0
    for place, cost in zip(places, costs):
        while places[behind] + 2 <= place:
            if costs[behind] < best_cost:
                best, best_cost = places[behind], costs[behind]
            behind += 1
        if best_cost + cost < least:
            found, least = (best, place), best_cost + cost
    return found


def prefix_and_pivots(word: str, words_with: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix pairs and of its two pivots; a word has four letters at least."""
    pairs = sorted((words_with.get(word[i : i + 2], 0), word[i : i + 2], i) for i in range(len(word) - 1))
    end = 2
    while max(p[2] for p in pairs[:end]) - min(p[2] for p in pairs[:end]) < 2:
        end += 1
    while end < len(pairs) and pairs[end][:2] == pairs[end - 1][:2]:  # equal pairs go together
        end += 1
    places = sorted(p[2] for p in pairs[:end])
    return places, rarest_disjoint(places, [words_with.get(word[i : i + 2], 0) for i in places])


def remainders(word: str, place: int, length: int) -> Iterator[str]:
    """What ``word`` must share with a word of ``length`` letters whose pivot is its pair at ``place``.

    One text for each region of that word that the edit may be in: the farther
    and the nearer half behind the pivot, the same two before it.
    """
    own = len(word)
    behind = length - place - 2
    if behind >= 0:
        near = behind // 2
        if place + 2 + near <= own:
            yield f"{length} {place} {word[: place + 2 + near]}"
        far = behind - near
        if behind and own - far >= place + 2:
            yield f"{length} {place} {word[: place + 2]} {word[own - far :]}"
    before = place + length - own
    if before >= 0:
        far = before // 2
        if before - far <= place:
            yield f"{length} -{before} {word[place - before + far :]}"
        if before and far <= place:
            yield f"{length} -{before} {word[:far]} {word[place:]}"


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of distinct words one edit apart, either way round.

    ``words`` has distinct ``word`` of at least four letters from ``count_words``, and ``n``.
    """
    ship_package(words.sparkSession)
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    # at most 90 * 90 rows, whatever the corpus: words have 26 + 64 different letters
    words_with = {r.pair: r.n for r in words.select("word", pair.alias("pair")).distinct().groupBy("pair").agg(F.count("*").alias("n")).collect()}
    words_with = words.sparkSession.sparkContext.broadcast(words_with)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                keys, rows, pivotal = [], [], []
                some = batch.slice(a, 2000)
                for i, word in enumerate(some.column(0).to_pylist()):
                    places, pivots = prefix_and_pivots(word, words_with.value)
                    own = {r for p in pivots for r in remainders(word, p, len(word))}
                    other = {r for p in places for d in (-1, 0, 1) for r in remainders(word, p, len(word) + d)}
                    keys += [xxhash.xxh3_64_intdigest(k) - (1 << 63) for texts in (own, other) for k in texts]
                    pivotal += [True] * len(own) + [False] * len(other)
                    rows += [i] * (len(own) + len(other))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(pivotal), *(c.take(pa.array(rows, pa.int64())) for c in some.columns)], ["key", "pivotal", "word", "n"])

    signed = written(words.select("word", "n").mapInArrow(sign, "key long, pivotal boolean, word string, n long"), "spelling")
    pivots = signed.where("pivotal").select("key", "word", "n")
    others = signed.where("not pivotal").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = pivots.join(others, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    ends = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    once = met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    both = once.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    return both.select("p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def group_variants(counts: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for words of ``min_length`` letters that occur ``min_count`` times.

    ``form`` is the commonest near word (of equals the smallest), if it occurs
    ``ratio`` > 1 times as often as the word itself; ``root`` is where following
    the forms ends, the word itself if it has none.  ``counts`` is ``word, n``
    as ``count_words`` gives it.
    """
    words = written(counts.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # each form is ``ratio`` times as common as the one before, so chains are short; every round doubles the steps taken
    steps = math.log((found.agg(F.max("n")).first()[0] or 1), ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
