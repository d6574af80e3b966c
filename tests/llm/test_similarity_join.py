import random
import re

import numpy as np
import pytest

from joblog.llm import similarity_join
from joblog.llm.similarity_join import Links, link_block, near_duplicates, similar


def expected(rows):
    """Compare every pair and follow all links."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = Links()
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                links.join(i, j)
    return {i: (len(s), links.root(i)) for i, s in sets.items()}


def corpus(seed):
    """Made-up texts with copies that were edited again and again."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    line = [word() for _ in range(12)]
    texts = []
    for _ in range(25):
        text = [word() for _ in range(rng.choice([1, 3, 5, 6, 9, 20, 60, 200]))] + line * rng.randint(0, 1)
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                text[rng.randrange(len(text))] = word().upper()
    texts += [None, "", " ", texts[4].upper(), "a b a b a b a b a b a", "A B a b a b a"]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@pytest.mark.parametrize("seed,block", [(1, 4000), (2, 3)])
def test_components_match_all_pairs(make_docs, monkeypatch, seed, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    rows = corpus(seed)
    got = near_duplicates(make_docs(rows).selectExpr("*", "1 as doc", "2 as size"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(rows)


def test_small_sets_meet_larger_ones(make_docs):
    rng = random.Random(7)
    rows = []
    for small, large in [(28, 36), (28, 35), (27, 34)] * 30:  # words; similarity 0.75 or more
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(large)]
        rows += [(len(rows), " ".join(words[:small])), (len(rows) + 1, " ".join(words))]
    got = near_duplicates(make_docs(rows))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(rows)


def test_tree_finds_every_link():
    rng = np.random.default_rng(5)
    base = [rng.integers(0, 1 << 32, 150, np.uint32) for _ in range(12)]
    sets = []
    for i in range(400):
        s = base[i % 12].copy()
        change = rng.integers(0, 150, rng.integers(0, 40))
        s[change] = rng.integers(0, 1 << 32, len(change), np.uint32)
        sets.append(np.unique(s[: rng.integers(110, 151)]))
    tree, plain = Links(), Links()
    link_block(list(range(400)), sets, [0] * 400, tree)
    for i in range(400):
        for j in range(i):
            if similar(sets[i], sets[j]):
                plain.join(i, j)
    assert [tree.root(i) for i in range(400)] == [plain.root(i) for i in range(400)]


def test_missing_ids_repeated_rows_and_no_rows(make_docs):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(make_docs(rows)).collect())
    assert got == [(0, 2, 3), (3, 2, 3), (3, 2, 3), (4, 0, 4)]
    assert near_duplicates(make_docs(rows).limit(0)).count() == 0
