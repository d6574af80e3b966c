import os
import random

import pytest
import tiktoken

from joblog.llm.bpe import Encoder
from joblog.llm.prefix_bpe import Prefixes, RankedTokens, decode_ids, encode_texts, read_ranks

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def definition():
    with open(FILE, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def vocabulary(definition):
    return RankedTokens(definition)


@pytest.fixture(scope="module")
def public(definition):
    ranks = {token: rank for rank, token in enumerate(read_ranks(definition))}
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_kind_of_character_and_random_text(vocabulary, public):
    own, rng = Encoder(vocabulary), random.Random(5)
    texts = ["".join(map(chr, range(a, min(a + 97, 0x3200)))) for a in range(0, 0x3200, 97)]
    letters = " \n\tabcdetheinr'sl1.,é<|>中\x1f\x85ключенияпом的是"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 20_000, " " * 301 + "x", "的是" * 5000, "x<|endoftext|>'s", "they'll we'Ll"]
    for text in texts:
        assert own.encode(text).tolist() == public.encode_ordinary(text), repr(text[:60])


def test_appends_and_edits_equal_a_fresh_encoding(vocabulary):
    rng = random.Random(7)
    some = lambda most: "".join(rng.choice("theinr sé的12") for _ in range(rng.randint(0, most))).encode()
    for _ in range(200):
        grown = Prefixes(vocabulary)
        for _ in range(4):
            grown.append(some(30))
        start = rng.randint(0, len(grown.data))
        end = rng.randint(start, len(grown.data))
        grown.replace(start, end, some(8))
        fresh = Prefixes(vocabulary, grown.data)
        assert grown.last == fresh.last and grown.ids() == fresh.ids()
    long = Prefixes(vocabulary, b"the rain in spain " * 5000)
    assert long.replace(100, 103, b"snow") < 200  # the other 90,000 entries stay


def test_round_trip_on_tables(spark, make_docs, definition):
    rows = [(1, "Hello there, zé!\n\n x"), (2, None), (3, ""), (3, "a <|endoftext|> b"), (None, "\U0001f600 ok " * 20_000)]
    ids = encode_texts(make_docs(rows).selectExpr("*", "7 as ids", "'x' as bytes"), definition)
    assert ids.columns == ["doc_id", "bytes", "ids"]
    back = decode_ids(ids, definition).collect()
    assert sorted((r.doc_id or 0, r.bytes.decode()) for r in back) == sorted((i or 0, t or "") for i, t in rows)
    assert decode_ids(encode_texts(make_docs(rows).limit(0), definition), definition).count() == 0
    broken = spark.createDataFrame([([257, None, 99_999, -1],), (None,)], "ids array<int>")
    assert [bytes(r.bytes) for r in decode_ids(broken, definition).collect()] == [read_ranks(definition)[257], b""]
