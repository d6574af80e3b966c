import random
import re
from collections import Counter

import pytest

from joblog.llm import queries
from joblog.llm.passage_dedup import remove_repeated_passages
from joblog.llm.suffix_dedup import remove_repeated_strings


def corpus(seed):
    """Made-up texts that share passages, copies, short cycles and odd white space."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 4)))
    shared = [[word() for _ in range(rng.choice([9, 13, 14, 40, 90]))] for _ in range(8)]
    docs = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(shared) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 30))]
        docs.append(rng.choice([" ", "\n", "\t  "]).join(parts))
    docs += [docs[3], docs[4] + " x", "", None, "ab " * 300, "z" * 1000, "  a b " * 20, docs[7]]
    ids = rng.sample(range(1000), len(docs))
    return list(zip(ids, docs))


def expected_passages(rows, size=13):
    first = {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][k : k + size]), i)
    out = {}
    for i, ws in split.items():
        gone = set()
        for k in range(len(ws) - size + 1):
            if first[tuple(ws[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    return out


def expected_strings(rows, size):
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[k : k + size] for b in raw.values() for k in range(len(b) - size + 1))
    out = {}
    for i, b in raw.items():
        gone = [False] * len(b)
        for k in range(len(b) - size + 1):
            if seen[b[k : k + size]] > 1:
                gone[k : k + size] = [True] * size
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), runs, bytes(c for c, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(make_docs, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(make_docs(rows)).collect()}
    assert got == expected_passages(rows)


@pytest.mark.parametrize("seed,size", [(1, 200), (2, 50)])
def test_strings_match_brute_force(make_docs, seed, size):
    rows = corpus(seed)
    result = remove_repeated_strings(make_docs(rows), window=size)
    got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept_bytes)) for r in result.collect()}
    assert got == expected_strings(rows, size)


def test_odd_tables(spark, make_docs):
    empty = make_docs([(1, "x")]).filter("doc_id > 1")
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_strings(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = make_docs([(5, text), (5, text), (None, text)]).selectExpr("*", "1 as doc", "2 as print", "3 as spans")
    passages = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(rows).collect())
    assert passages == [(0, 60), (5, 0), (5, 0)]
    assert [len(r.kept_bytes) for r in remove_repeated_strings(rows).collect()] == [0, 0, 0]


def test_listing_gives_the_bytes_removed(spark, make_docs, tmp_path):
    shared = " ".join(f"w{i}" for i in range(100))
    make_docs([(1, f"{shared} one"), (2, f"two\n{shared}"), (3, "alone"), (4, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.string_dedup(spark, str(tmp_path))
    assert out.dtypes[:4] == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint")]
    n = len(shared)
    assert sorted(tuple(r)[:4] for r in out.collect()) == [(1, n + 4, n, 1), (2, n + 4, n, 1), (3, 5, 0, 0), (4, 0, 0, 0)]
