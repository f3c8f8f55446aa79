"""The operators over the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.llm.exact_duplicates import duplicate_groups
from dryspell.llm.importance import resample
from dryspell.llm.language import held_out, learn_profiles, predict_language
from dryspell.llm.licenses import find_licenses
from dryspell.llm.mixing import mix_sources
from dryspell.llm.near_duplicates import near_duplicates
from dryspell.llm.quality_model import learn_quality, score_quality
from dryspell.llm.quality_rules import apply_rules
from dryspell.llm.repeats import repeated_passages
from dryspell.llm.token_counts import count_tokens
from dryspell.llm.tokens import encode_documents
from dryspell.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in `documents`."""
    return find_licenses(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several `documents` hold."""
    return repeated_passages(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of `documents`, encoded and decoded."""
    return encode_documents(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each of `documents`."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each of `documents`, learned from those that aren't held out."""
    docs = table(spark, folder, "documents")
    found = predict_language(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among `documents`."""
    return near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each of `documents`, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    model = learn_quality(docs, table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among `documents`."""
    return duplicate_groups(table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of `documents` and whether the quality rules keep them."""
    return apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of `documents` under a vocabulary with word ends."""
    return count_tokens(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all `embeddings`."""
    return whiten(table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of `documents`, drawn for their likeness to the texts of `benchmark`."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
