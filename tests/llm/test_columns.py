"""Text operators over tables with columns named as their own, null ids and no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dryspell.llm import exact_duplicates, importance, language, licenses, mixing, near_duplicates, quality_model, quality_rules, repeats

CLASHING = "quality share row labelled size place own doc named digest bucket line n source_size last_0".split()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(8)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; one has no id, one no text.
    rows = [(i, f"the garden of house {i} was open to all who came by " * (i + 1), "en", "web") for i in range(8)]
    rows += [(None, "a text without an id of its own", "en", "web"), (9, None, "en", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *(F.lit("x").alias(name) for name in CLASHING))


OPERATORS = {
    "language": lambda d, labels: language.predict_language(d, language.learn_profiles(d)),
    "quality": lambda d, labels: quality_model.score_quality(d, quality_model.learn_quality(d, labels)),
    "rules": quality_rules.apply_rules,
    "mixing": lambda d, labels: mixing.mix_sources(d),
    "exact duplicates": lambda d, labels: exact_duplicates.duplicate_groups(d),
    "near duplicates": lambda d, labels: near_duplicates.near_duplicates(d),
    "repeats": lambda d, labels: repeats.repeated_passages(d),
    "licenses": lambda d, labels: licenses.find_licenses(d),
    "importance": lambda d, labels: importance.resample(d, d.selectExpr("doc_id as item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_are_ignored(docs, labels, name):
    plain = docs.select("doc_id", "text", "lang", "source")
    found, expected = (sorted(map(repr, OPERATORS[name](d, labels).collect())) for d in (docs, plain))
    assert found == expected
    assert OPERATORS[name](docs.limit(0), labels).count() == 0


def test_stages_return_the_columns_they_were_given(spark, docs):
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        left = stage(spark, docs, "")
        assert left.schema.names == docs.schema.names
        assert {r.row for r in left.collect()} == {"x"}


def test_mix_takes_what_the_plan_says(spark):
    # Ids that repeat, with texts of other lengths.
    rows = [(i % 900, "w " * (i * 7 % 31), "abc"[i * i % 3]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.mix_sources(docs).groupBy("doc_id", "size").agg(F.sum("copies").alias("n")).where("n > 0")
    taken = mixing.mixed_documents(docs).groupBy("doc_id", mixing.n_words(F.col("text")).alias("size")).agg(F.count("*").alias("n"))
    assert sorted(map(tuple, taken.collect())) == sorted(map(tuple, planned.collect()))
