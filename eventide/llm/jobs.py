"""Corpus jobs: ``(spark, table_folder) -> DataFrame``, each over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.alignment import align_tokens, score_links
from eventide.llm.columns import read
from eventide.llm.grading import grade_texts, train_grade_model
from eventide.llm.licences import scan_licences
from eventide.llm.mixing import mixed_sizes
from eventide.llm.neighbours import nearest_neighbours
from eventide.llm.pieces import piece_functions
from eventide.llm.secret_scan import FORMS, scan_secrets
from eventide.llm.similarity import near_duplicate_groups
from eventide.llm.urls import UrlRule, judge_urls

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = [
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
]


def piece_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_ranks() -> str:
    """The ranks of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, grade)``: 0 for toxic, 1 for poor and 2 for good documents."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return read(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is likely a good one."""
    docs = read(spark, folder, "documents")
    graded = grade_texts(docs, train_grade_model(docs, quality_ratings(spark, folder)))
    return graded.withColumn("selected", F.col("top_probability") >= 0.5)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    mixed = mixed_sizes(read(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as counts and digests."""
    encode, decode = piece_functions(spark, piece_model())
    encoded = read(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = align_tokens(read(spark, folder, "documents"), byte_ranks(), piece_model())
    digests = aligned.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links",
        F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"))
    return score_links(digests).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by form, a digest of those, and all spans."""
    found = scan_secrets(read(spark, folder, "documents"), byte_ranks())
    forms = [kind for kind, *_ in FORMS]
    counts = [F.size(spans_of([kind])).cast("long").alias(f"n_{kind}") for kind in forms]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written_spans(spans_of(forms)).cast("binary"), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))
