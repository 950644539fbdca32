import os
import random

import pytest
from tokenizers import Tokenizer

from boxloom.llm import bpe
from tests.llm.helpers import documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

ALPHABETS = ["ab", "the andingtion", "aeiouß çéñ", "的一是不了人我在", "aA'sS.!-İΣH̱", "a\n\t \x1c b1"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_join_to_the_tokenizers_own_encoding(name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read(), part=24)
    rng = random.Random(7)
    for i in range(600):
        letters = rng.choice(ALPHABETS)
        text = "".join(rng.choice(letters) for _ in range(rng.choice([3, 60, 200, 900])))
        if i % 50 == 0:
            text = f"{text}<|endoftext|>{text}"
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_texts_come_back_as_the_tokenizer_decodes_them(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = [None, "", " \n", "Hello, World!", "Hello, World!", "x" * 60_000, "naïve 漢字漢字 3.14"]
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("source", "decoded")
    found = {r.doc_id: r for r in bpe.encode(docs, path).collect()}
    own = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert (found[i].token_ids, found[i].decoded) == (ids, own.decode(ids, skip_special_tokens=False))
    assert bpe.encode(documents(spark, []), path).count() == 0
