"""From raw documents to token counts of a mixed corpus, stage by stage.

Each stage takes what the one before kept, and is written before the next reads
it. A run that stops can go on from the last stage written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.llm.exact_duplicates import duplicate_groups
from dryspell.llm.language import held_out
from dryspell.llm.mixing import mixed_documents
from dryspell.llm.near_duplicates import near_duplicates
from dryspell.llm.quality_model import good_documents, learn_quality
from dryspell.llm.queries import table
from dryspell.llm.tokens import encode_documents
from dryspell.plans.context import keep


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row, as a doc_id may be null or shared. Written, so that the numbers stay."""
    return keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def _as_documents(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _chosen(rows: DataFrame, groups: DataFrame, group: str, best: Column) -> DataFrame:
    """The row of each group for which `best`, a struct that ends with the row's number, was chosen."""
    ids = rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "row")
    members = groups.select(F.col("doc_id").alias("row"), F.col(group).alias("group")).join(ids, "row")
    wanted = members.groupBy("group").agg(best.alias("best")).select(F.col("best.row").alias("wanted"))
    return rows.join(wanted, F.col("row") == F.col("wanted"), "left_semi").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return good_documents(docs, learn_quality(docs, table(spark, sf_dir, "labels").where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the largest doc_id."""
    rows = _numbered(docs)
    return _chosen(rows, duplicate_groups(_as_documents(rows)), "keep_id", F.max(F.struct("doc_id", "row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id."""
    rows = _numbered(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return _chosen(rows, near_duplicates(_as_documents(rows)), "component_id", first)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source towards its target, some repeatedly."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
