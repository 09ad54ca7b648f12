from rosterflow.operators.dedup import greatest_per_key


def test_greatest_row_per_key_shuffles_the_key_once(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("a", 2, "b"), (None, 3, "c"), (None, 1, "z")], "row_key string, n int, t string")
    best = greatest_per_key(rows, "row_key", ["t", "row_key", "n"])
    assert best.columns == ["t", "row_key", "n"]
    assert {tuple(r) for r in best.collect()} == {("x", "a", 1), ("z", None, 1)}
    packed = best._jdf.queryExecution().optimizedPlan().toString().split("max(struct(")[1].split("))")[0]
    assert "row_key" not in packed
