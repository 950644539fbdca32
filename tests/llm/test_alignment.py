import collections
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from boxloom.llm import alignment
from boxloom.llm.common import written
from tests.llm.helpers import documents, noise

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_galloping_finds_what_two_lists_share():
    rng = random.Random(1)
    for _ in range(400):
        space = rng.choice([5, 60, 5000])
        a, b = (sorted(rng.sample(range(space), rng.randint(1, min(space, 300)))) for _ in range(2))
        if len(a) > len(b):
            a, b = b, a
        in_a, in_b = alignment.common_ends(np.array(a), np.array(b), stretch=rng.choice([1, 3, 64]))
        assert [(a[i], b[j]) for i, j in zip(in_a, in_b)] == [(x, x) for x in a if x in set(b)]


def plain(text, a, b):
    """Groups of one text by whole encodings and sets of ends."""
    if not text:
        return None
    letters = alignment.byte_letters()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    parts_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return None
    ends_a, ends_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[i:x], ids_b[j:y]))
        i, j = x, y
    return groups


@needs_vocabularies
@pytest.mark.parametrize("part", [alignment.PART_WORDS, 7])
def test_alignment_equals_whole_encodings(spark, monkeypatch, part):
    monkeypatch.setattr(alignment, "PART_WORDS", part)
    files = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rng = random.Random(8)
    alphabets = ["the andingtion ", "aA'sS.!-İΣé ", "的一是不 \U0001f600", "a\n\t \x1c 　b1", "x  y"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 9, 80]))) for alphabet in alphabets for _ in range(25)]
    texts += [None, "", " ", "a", " a ", "<|endoftext|> <s> </s><unk>", "a▁b", "é ño", "word " * 40, "word " * 40, noise(3, 60), "z" * 5000]
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("source", "links").withColumnRenamed("lang", "_text")
    aligned = written(alignment.align(docs, *files, keep=["doc_id", "_text"]), "alignment")
    scores = {r.doc_id: r for r in alignment.link_scores(aligned, "doc_id").collect()}
    expected = {i: plain(t, a, b) for i, t in enumerate(texts)}
    pairs = collections.Counter((x[-1], y[-1]) for groups in expected.values() for x, y in groups or [])
    most = collections.Counter()
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    for r in aligned.collect():
        groups = expected[r.doc_id] or []
        assert r.groups == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups), texts[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
        links = [(x[-1], y[-1]) for x, y in groups]
        assert r.links == [x << 32 | y for x, y in links]
        if links:
            s = scores[r.doc_id]
            assert (s.n_links, s.n_best, s.count_sum) == (len(links), sum(pairs[k] == most[k[1]] for k in links), sum(pairs[k] for k in links))
    assert sum(g is not None for g in expected.values()) > 90
    assert alignment.align(documents(spark, []), *files).count() == 0
