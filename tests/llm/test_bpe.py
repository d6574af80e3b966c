import os
import random

import pytest
from tokenizers import Tokenizer

from joblog.llm.bpe import Encoder, Vocabulary, decode, encode

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def definition():
    with open(FILE, "rb") as file:
        return file.read()


def test_every_kind_of_character_and_random_text(definition):
    public, own = Tokenizer.from_file(FILE), Encoder(Vocabulary(definition))
    rng = random.Random(5)
    texts = ["".join(map(chr, range(a, min(a + 97, 0x3200)))) for a in range(0, 0x3200, 97)]
    texts += ["".join(rng.choice(" \n\tabcdetheinr'sl1.,é<|>中\x1f\x85 ") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 301 + "x", "aaaa bbb" * 50, "x<|endoftext|>'s y<|endoftext|>", "they'll we'Ll"]
    for text in texts:
        assert own.encode(text).tolist() == public.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_on_tables(spark, make_docs, definition):
    rows = [(1, "Hello there, zé!\n\n x"), (2, None), (3, ""), (3, "a <|endoftext|> b"), (None, "\U0001f600 ok " * 200)]
    docs = make_docs(rows).selectExpr("*", "7 as ids", "'x' as other")
    ids = encode(docs, definition)
    assert ids.columns == ["doc_id", "other", "ids"]
    back = decode(ids, definition).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t in rows)
    assert decode(encode(docs.limit(0), definition), definition).count() == 0
    broken = spark.createDataFrame([([20543, 99999, 47249],), (None,)], "ids array<int>")
    public = Tokenizer.from_file(FILE)
    assert [r.text for r in decode(broken, definition).collect()] == [public.decode([20543, 47249], skip_special_tokens=False), ""]
