"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes each
stage's result as Parquet in the shared folder and reads it back for the next one, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import read
from tillflow.llm.mixing import damped_weights, mix_documents
from tillflow.llm.quality_classifier import fit_quality_model, graded_examples, keep_good
from tillflow.llm.secret_scan import redact_secrets
from tillflow.llm.sentencepiece_codec import encode_documents, read_model
from tillflow.llm.simhash import drop_near_duplicates
from tillflow.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier fitted on the labelled ones finds good."""
    graded = graded_examples(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return keep_good(docs, fit_quality_model(graded))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with secrets replaced in their text, and their length brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in an order in which every source keeps its target share, which grows with the root of its text."""
    return mix_documents(docs, damped_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their text in place of the text.

    ``docs`` are the mixed documents as read from their files.  Spark does not read files in the order they were
    written in; sorting by ``mixed_file`` and ``mixed_row`` restores it.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("mixed_file"), F.col("_metadata.row_index").alias("mixed_row"))
    return encode_documents(placed, read_model()).drop("text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = fresh_dir(spark, "corpus"), read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
