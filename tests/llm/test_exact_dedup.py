import hashlib
import re

from joblog.llm.exact_dedup import find_copies, register


def written(make_docs, rows, path):
    make_docs(rows).selectExpr("*", "'x' as digest", "1 as id").write.mode("append").parquet(path)
    return path


def test_smallest_id_of_equal_texts_stays(spark, make_docs, tmp_path):
    rows = [(9, "a  b\tc"), (3, "a b c"), (5, "a b c "), (4, None), (2, ""), (8, "\x0b"), (7, " "), (6, "é" * 50_000), (1, "é" * 50_000)]
    got = {r.doc_id: r for r in find_copies(spark, written(make_docs, rows, f"{tmp_path}/docs")).collect()}
    same = {}
    for i, text in rows:
        same.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    assert len(got) == len(rows)
    for text, ids in same.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), i == min(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_rows_without_id_repeated_rows_and_no_rows(spark, make_docs, tmp_path):
    rows = [(None, "a"), (2, "a"), (2, "a"), (None, "b")]
    got = sorted((r.text_sha256[:2], r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in find_copies(spark, written(make_docs, rows, f"{tmp_path}/a")).collect())
    assert [g[1:] for g in got if g[0] == "ca"] == [(0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]
    assert [g[1:] for g in got if g[0] == "3e"] == [(0, 0, 1, True)]
    make_docs(rows).limit(0).write.parquet(f"{tmp_path}/none")
    assert find_copies(spark, f"{tmp_path}/none").count() == 0


def test_state_goes_on_when_files_arrive_later(spark, make_docs, tmp_path):
    docs, state = f"{tmp_path}/docs", f"{tmp_path}/state"
    register(spark, written(make_docs, [(5, "a"), (6, "b")], docs), state)
    _, later = register(spark, written(make_docs, [(1, "a"), (7, "c")], docs), state)
    assert sorted((r.keep_id, r.group_size) for r in later.collect()) == [(1, 2), (6, 1), (7, 1)]
