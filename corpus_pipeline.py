"""A training corpus from raw documents, stage by stage.

Every stage takes ``(spark, docs, folder)``: the documents its predecessor kept
and the table folder. It returns a DataFrame that is written as Parquet and read
again for the next stage, so a lost executor costs part of one stage at most.
The stages set the session's Arrow batch size to suit long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import read
from eventide.llm.grading import keep_top_grade, train_grade_model
from eventide.llm.jobs import SOURCE_WEIGHTS, piece_model, quality_ratings
from eventide.llm.mixing import mix_documents
from eventide.llm.pieces import piece_functions
from eventide.llm.similarity import drop_near_duplicates
from eventide.runtime import fresh_folder


# Whole texts that Spark hands to a Python worker at a time. Its default of 10,000
# rows is meant for short ones and would take hundreds of megabytes on each executor.
TEXTS_AT_ONCE = 1000


def _hand_over_few_texts(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are probably toxic or poor."""
    _hand_over_few_texts(spark)
    return keep_top_grade(docs, train_grade_model(docs, quality_ratings(spark, folder)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _hand_over_few_texts(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents until each source has its share of words."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the mixed documents: ``(doc_id, source, n_tokens, ids)``."""
    _hand_over_few_texts(spark)
    encode, _ = piece_functions(spark, piece_model())
    encoded = docs.select("doc_id", "source", encode("text").alias("ids"))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality grades", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; the files of each stage stay
    in the shared checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
