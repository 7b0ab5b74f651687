import corpus_pipeline


def test_one_row_of_each_class_stays_with_null_and_repeated_ids(spark):
    rows = [(None, "one two three"), (None, "four five six"), (1, "seven eight"), (1, "seven eight"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, set(rows)))


def test_contaminated_rows_are_judged_one_by_one(spark, tmp_path):
    """Made-up rows: a clean one shares its id with a contaminated one, another contaminated one has no id."""
    passage = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, passage, "x"), (1, "clean text", "y"), (None, passage, "x"), (None, None, "z")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string, row_key string"), str(tmp_path))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[1], rows[3]]))


def test_hidden_secrets_leave_other_columns(spark):
    # A made-up password.
    docs = spark.createDataFrame([(1, "password=abcdefgh12 x", 10, "mine")], "doc_id long, text string, n_chars int, secrets string")
    assert [tuple(r) for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()] == [(1, "[SECRET] x", 10, "mine")]
