"""From raw documents to training tokens: language, duplicates, repeated passages, benchmark leaks, tokens."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontamination import contaminated
from carelake.llm.jobs import piece_model
from carelake.llm.language_id import UNKNOWN, learn_prototypes, predict_language
from carelake.llm.near_dedup import near_duplicates
from carelake.llm.pieces import encode_texts
from carelake.llm.word_dedup import remove_repeated_passages
from carelake.session import shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters; ``lang`` becomes the language that the text is in.

    Without any labelled document no language can be learned: all texts with letters stay as they are.
    """
    found = predict_language(docs, learn_prototypes(docs)).where(~F.col("lang_pred").eqNullSafe(UNKNOWN))
    return found.withColumn("lang", F.coalesce("lang_pred", "lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id has too; every document stays."""
    out = remove_repeated_passages(docs, keep_spacing=True)
    out = out.select("doc_id", F.col("kept").alias("text"), "rest.*").withColumn("n_chars", F.length("text").cast("long"))
    return out.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every document into SentencePiece ids, with merge-dropout."""
    return encode_texts(docs, piece_model(), dropout=0.1)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the cluster's shared folder and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
