from tests.conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from boardwalk.sources.tables import table_path


def test_stages_shrink_the_corpus_and_keep_its_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(table_path(folder, "documents"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select(F.countDistinct("doc_id")).first()[0] == docs.count()


def test_stages_drop_rows_not_ids(spark, tmp_path):
    words = lambda k: " ".join(f"w{k}x{i * i}" for i in range(60))
    near = lambda text: text.upper()  # case does not count
    docs = spark.createDataFrame(
        [(1, words(1)), (1, words(1)), (2, near(words(1))), (2, words(2)), (None, words(1)), (None, words(3)), (None, words(3))], "doc_id long, text string"
    )
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(1, words(1)), (2, words(2)), (None, words(3))]

    spark.createDataFrame([("q", words(1))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(clean, key=lambda r: r.text) == [(2, words(2)), (None, words(3)), (None, words(3))]
