"""Every operator on documents with missing values, repeated rows and columns named like its own."""

import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, prose

import corpus_pipeline
from urnaflow.llm import decontamination, mixture, private_data, repeats, sharding, simhash_dedup, toxicity

#: Names that operators give to columns of their own.
CLASHING = (
    "_copies", "_copy", "_id", "a", "again", "b", "base", "best", "bucket", "component", "component_id", "copies", "copy", "count",
    "extra", "fingerprint", "first", "id", "item_id", "key", "label", "link", "n", "node", "of", "p", "row", "score", "shard", "size",
    "slot", "spans", "taken", "target", "text_hash", "toxic", "toxicity",
)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [*ODD_TEXTS, prose(1, 200), prose(1, 200), prose(2, 80)]
    rows = [(k, text, ("web", "", None)[k % 3]) for k, text in enumerate(texts)]
    rows += [*rows[-2:], (None, prose(1, 200), "web"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.select("*", *[F.lit("x").alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(1, 0), (2, None), (None, 1), (10, 1), (10, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(2, 30)), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(
    "operator",
    [simhash_dedup.near_duplicates, repeats.remove_repeats, private_data.find_personal_data, mixture.mix_sources, sharding.assign_shards],
)
def test_one_row_for_each_row(odd_docs, operator):
    found = operator(odd_docs)
    ids = [sorted(str(r[0]) for r in rows.select("doc_id").collect()) for rows in (found, odd_docs)]
    assert ids[0] == ids[1]


def test_stages_keep_the_columns(spark, odd_docs, tables):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, odd_docs, tables)
        assert left.columns == odd_docs.columns, name
        assert {r.doc_id for r in left.collect()} <= {r.doc_id for r in odd_docs.select("doc_id").collect()}, name
    sharded = corpus_pipeline.STAGES[-1][1](spark, odd_docs, tables)
    assert sharded.count() == odd_docs.count()


def test_documents_without_id_stay(spark, odd_docs, tables):
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    left = decontamination.remove_contaminated(odd_docs, benchmark)
    assert left.where("doc_id is null").count() == 2
    model = toxicity.train_toxicity(odd_docs, spark.read.parquet(f"{tables}/labels.parquet"))
    assert toxicity.score_toxicity(odd_docs, model).count() == odd_docs.count()
