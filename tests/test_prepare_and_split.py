"""Cleaning, set operations and reproducible splits on small built tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from arborist.operators import prepare, split
from arborist.sources.csv import piece_count, split_delimited


def test_ltrim_strips_only_leading_spaces(spark):
    df = spark.createDataFrame([(" a",), ("\tb",), ("c ",), ("  ",), (None,)], "s string")
    got = [r[0] for r in prepare.ltrim_columns(df).collect()]
    assert got == ["a", "\tb", "c ", "", None]


def test_bad_numbers_become_null_not_errors(spark):
    df = spark.createDataFrame([("50",), (" ?",), ("",), ("1,234",), ("\t7",)], "x string")
    got = [r[0] for r in prepare.cast_continuous(prepare.ltrim_columns(df), ["x"]).collect()]
    assert got == [50.0, None, None, None, 7.0]


def test_label_loses_every_dot(spark):
    df = spark.createDataFrame([(">40K.",), ("<=40K",), ("a.b.",)], "label string")
    assert [r[0] for r in prepare.normalize_label(df, "label").collect()] == [">40K", "<=40K", "ab"]


def test_split_delimited_keeps_spaces_and_pads_missing_pieces(spark):
    df = spark.createDataFrame([("a, b,,c ",), ("x",), ("1,2,3,4,5",)], "line string")
    rows = df.select(*split_delimited("line", 4), piece_count("line").alias("n")).collect()
    assert tuple(rows[0]) == ("a", " b", "", "c ", 4)
    assert tuple(rows[1]) == ("x", None, None, None, 1)
    assert tuple(rows[2]) == ("1", "2", "3", "4", 5)


def test_except_distinct_drops_duplicates_and_matches_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(2, None)], "k int, v string")
    assert sorted(tuple(r) for r in prepare.except_distinct(a, b).collect()) == [(1, "x"), (3, "y")]
    assert prepare.union_all(a, b).count() == 5


def test_one_row_per_key_removes_redelivered_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, v string")
    assert prepare.one_row_per_key(df, "id").count() == 2


def test_hash_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "key")
    one = {r["key"]: r["split"] for r in split.hash_split(df.coalesce(1), "key").collect()}
    four = {r["key"]: r["split"] for r in split.hash_split(df.repartition(4), "key").collect()}
    assert one == four
    share = sum(v == "train" for v in one.values()) / len(one)
    assert 0.75 < share < 0.85


def test_stratified_split_is_a_true_partition_and_unlisted_classes_are_test(spark):
    rows = [(i, "a" if i % 3 else "b", "dup") for i in range(300)] + [(1000, "z", "dup")]
    df = spark.createDataFrame(rows, "id int, cls string, payload string")
    out = split.stratified_split(df, "id", "cls", {"a": 0.5, "b": 1.0}, seed=7)
    assert out.count() == df.count()
    assert out.where((F.col("cls") == "b") & (F.col("split") == "test")).count() == 0
    assert out.where(F.col("cls") == "z").first()["split"] == "test"


def test_except_remainder_loses_unsampled_copies_of_sampled_rows(spark):
    df = spark.createDataFrame([(1, 10, "t"), (2, 10, "t"), (3, 11, "t")], "id int, h int, s string")
    train = df.where("id = 1")
    remainder = split.except_remainder(df, train, ["h", "s"])
    assert [tuple(r) for r in remainder.collect()] == [(11, "t")]


def test_random_split_with_key_is_complete(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "key")
    parts = split.random_split(df, [0.7, 0.2, 0.1], seed=3, key="key")
    assert sum(p.count() for p in parts) == 500
    assert len({r["key"] for p in parts for r in p.collect()}) == 500


def test_headerless_csv_keeps_text_exactly(spark, tmp_path):
    # Made-up survey-like lines for the test: leading spaces, a quote, a tab, a short line.
    path = tmp_path / "extract.csv"
    path.write_text('39, State-gov, "x, 40\n50,\tSelf, 83311\n7\n', encoding="utf-8")
    from arborist.sources.csv import read_headerless_csv

    rows = [tuple(r) for r in read_headerless_csv(spark, str(path), n_fields=3).collect()]
    assert rows == [("39", " State-gov", ' "x'), ("50", "\tSelf", " 83311"), ("7", None, None)]


def test_format_table_cleans_in_one_projection(spark):
    from arborist.spec import FeatureSpec

    raw = spark.createDataFrame([("39", " Private", " >40K."), (" ?", " n/a", " <=40K")], "_c0 string, _c1 string, _c2 string")
    spec = FeatureSpec("label", categorical=("work",), continuous=("age",))
    out = prepare.format_table(raw, ["age", "work", "label"], spec)
    assert [tuple(r) for r in out.collect()] == [(39.0, "Private", ">40K"), (None, "n/a", "<=40K")]
    assert out.schema["age"].dataType.simpleString() == "double"


def test_align_predictions_keeps_unmatched_left_rows(spark):
    from arborist.operators.evaluate import align_predictions

    a = spark.createDataFrame([(1, 0.0), (2, 1.0)], "id int, forest double")
    b = spark.createDataFrame([(1, 0.0)], "id int, surrogate double")
    got = sorted(tuple(r) for r in align_predictions(a, b, "id").collect())
    assert got == [(1, 0.0, 0.0), (2, 1.0, None)]


def test_stratified_sample_is_the_train_side(spark):
    rows = [(i, "a" if i % 4 else "b") for i in range(400)] + [(999, "c")]
    df = spark.createDataFrame(rows, "id int, cls string")
    sample = split.stratified_sample(df, "id", "cls", {"a": 0.5, "b": 0.25}, seed=100)
    train = split.stratified_split(df, "id", "cls", {"a": 0.5, "b": 0.25}, seed=100).where("split = 'train'")
    assert sorted(r["id"] for r in sample.collect()) == sorted(r["id"] for r in train.collect())
    assert sample.where("cls = 'c'").count() == 0


def test_rows_are_numbered_in_order_within_their_group(spark):
    rows = [("a", k % 50, k) for k in range(400)] + [(None, 3, 1), (None, None, 2), ("b", 1, 1)]
    df = spark.createDataFrame(rows, "g string, x int, y int").repartition(7)
    found = prepare.number_rows(df, "place", [F.desc("x"), "y"], within=["g"]).collect()
    expected = []
    for group in ("a", None, "b"):
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        expected += [(*r, k) for k, r in enumerate(ordered)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    everything = prepare.number_rows(df, "place", ["y"]).collect()
    assert [r.y for r in sorted(everything, key=lambda r: r.place)] == sorted(r[2] for r in rows)
    assert {r.place for r in everything} == set(range(len(rows)))


def test_copies_meet_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prepare, "GATHERED_ROWS", 10)
    spark.range(1000).selectExpr("id % 500 AS key").coalesce(1).write.parquet(str(tmp_path / "t"))
    table = prepare.gather_copies(spark.read.parquet(str(tmp_path / "t")), "key")
    held = table.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct("key").alias("keys")).collect()
    assert sum(r.n for r in held) == 1000 and sum(r.keys for r in held) == 500 and max(r.n for r in held) < 100


def test_fits_get_partitions_by_their_rows(spark, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    rows = spark.range(1000)
    try:
        spark.conf.set(setting, "200")
        assert prepare.deal_by_key(rows, "id").rdd.getNumPartitions() == prepare.DEALT_LEAST
        monkeypatch.setattr(prepare, "DEALT_ROWS", 10)
        assert prepare.deal_by_key(rows, "id").rdd.getNumPartitions() == 100
    finally:
        spark.conf.set(setting, before)
