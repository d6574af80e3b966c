
from joblog.operators.encoding import decode, encode, fit_dictionaries, load_dictionaries, sampled_counts, save_dictionaries


def test_rank_ties_and_unknown(spark, scratch):
    values = ["b", "b", "a", "a", "c", "z", "z", "z", None]
    df = spark.createDataFrame([(v,) for v in values], "severity string")
    dicts = fit_dictionaries(df, ["severity"])
    save_dictionaries(dicts, f"{scratch}/d")
    dicts = load_dictionaries(spark, f"{scratch}/d")
    probe = spark.createDataFrame([(v,) for v in ["z", "a", "b", "c", None, "unseen"]], "severity string")
    encoded = encode(probe, dicts, ["severity"], drop_inputs=False)
    got = {r.severity: r.severity_index for r in encoded.collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0, None: 4.0, "unseen": 4.0}
    back = decode(encoded, dicts, "severity", "severity_index", "again")
    assert all(r.again == (r.severity if r.severity_index < 4 else None) for r in back.collect())


def test_empty_fit_maps_to_zero(spark):
    empty = spark.createDataFrame([], "severity string")
    dicts = fit_dictionaries(empty, ["severity"])
    probe = spark.createDataFrame([("x",), (None,)], "severity string")
    assert [r.severity_index for r in encode(probe, dicts, ["severity"]).collect()] == [0.0, 0.0]


def test_code_point_order_for_ties(spark):
    values = ["é", "z", "Z", "a"]
    df = spark.createDataFrame([(v,) for v in values], "qos string")
    rows = fit_dictionaries(df, ["qos"]).orderBy("label_index").collect()
    assert [r.label for r in rows] == sorted(values)


def test_counts_of_a_sample_follow_the_rows_of_each_label(spark):
    # Made-up labels: two with many rows, 2,000 with one row each.
    rows = [("state", "a", 10**9), ("state", "b", 10**6)] + [("qos", f"q{i}", 1) for i in range(2_000)]
    counts = spark.createDataFrame(rows, "column_name string, label string, label_count long")
    got = {r.label: r.label_count for r in sampled_counts(counts, 0.01).collect()}
    assert abs(got.pop("a") - 10**7) < 20_000 and abs(got.pop("b") - 10**4) < 600
    assert 2 <= len(got) <= 50 and set(got.values()) == {1}
    again = {r.label: r.label_count for r in sampled_counts(counts.repartition(7), 0.01).filter("column_name = 'qos'").collect()}
    assert again == got
