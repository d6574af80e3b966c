import random
from collections import Counter

import numpy as np
import pytest
from joblog.llm.decontaminate import Index, find_benchmark_items


def sentence(rng, n):
    words = ["the", "of", "and"] * 4 + ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    rng.shuffle(words)
    return " ".join(words[:n]).capitalize() + "."


def test_only_documents_with_an_item_are_found(spark, make_docs):
    rng = random.Random(3)
    items = [(i, f"{sentence(rng, 12)} {sentence(rng, rng.choice([2, 5, 20]))}") for i in range(60)]
    table = spark.createDataFrame([*items, (90, None), (91, ""), (92, "?!")], "item_id long, text string")
    filler = [sentence(rng, rng.randint(5, 400)) for _ in range(80)]
    rows = list(enumerate(filler))
    planted = set()
    for i in range(40):
        n = rng.randrange(60)
        rows.append((100 + i, f"{rng.choice(filler)}\n{items[n][1].upper() if i % 2 else items[n][1]} {rng.choice(filler)}"))
        planted.add((100 + i, n))
    rows += [(300, None), (301, ""), (302, items[5][1].split(".")[0] + ". " + filler[1])]  # the question alone
    found = find_benchmark_items(make_docs(rows).selectExpr("*", "1 as item_id"), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted
    assert find_benchmark_items(make_docs(rows), table.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_many_items_are_searched_at_once(spark, make_docs):
    rng = random.Random(5)
    items = [(i, f"{sentence(rng, rng.randint(6, 40))} {sentence(rng, 9)}") for i in range(90)]
    table = spark.createDataFrame(items, "item_id long, text string")
    # Items with their ends cut off score close to the threshold.
    docs = make_docs([(i, f"{sentence(rng, 200)} {t[: rng.randint(len(t) * 9 // 10, len(t))]} {sentence(rng, 90)}") for i, t in items])
    found = [
        {(r.doc_id, r.item_id): (round(r.score, 9), r.question_overlap, r.answer_overlap) for r in find_benchmark_items(docs, table, items_at_once=n).collect()}
        for n in (1000, 30)
    ]
    assert found[0] == found[1] and len(found[0]) > 20


def test_block_bounds_lose_no_item():
    rng = random.Random(4)
    index = Index.build([(i, sentence(rng, rng.randint(3, 30))) for i in range(100)])
    for _ in range(200):
        terms = sorted(rng.sample(range(len(index.terms)), 40))
        score = {}
        for t in terms:
            for n, s in index.postings[t]:
                score[n] = score.get(n, 0) + s
        import numpy as np

        assert dict(index.search(np.array(terms), 0.3)).keys() == {n for n, s in score.items() if s >= 0.3}
