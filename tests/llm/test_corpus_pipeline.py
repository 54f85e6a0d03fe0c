import os

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert 0.6 * rows < docs.count() <= rows
        rows = docs.count()
    packed = corpus_pipeline.pack_windows(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == rows


def test_run_on_odd_and_on_no_documents(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, odd).count() > 0
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_with_null_and_repeated_ids(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    table = lambda rows: spark.createDataFrame([(k, text(t), "en", "x", 1) for k, t in rows], DOCS).repartition(3)
    left = lambda docs: sorted(((r.doc_id or 0, r.text.split("0")[0]) for r in docs.collect()))
    docs = table([(None, "a"), (None, "b"), (1, "c"), (1, "c"), (1, "c"), (2, "d"), (2, "c"), (None, "d")])
    assert left(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [(0, "a"), (0, "b"), (1, "c"), (2, "d")]

    spark.createDataFrame([("1", text("leak"))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(None, "a"), (None, "leak"), (1, "b"), (1, "leak")])
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == [(0, "a"), (1, "b")]


def test_extra_columns_come_through_unchanged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["n_lines", "n_removed", "row_key", "quality_score", "_id", "_removed", "print", "component_id", "version"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        own = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in names})
        left = stage(spark, own, folder)
        assert left.columns == own.columns, name
        rows = left.select("doc_id", *names).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name
    assert corpus_pipeline.pack_windows(spark, own, folder).count() > 0
