"""The operators over the tables of a snapshot folder, as functions of (spark, path)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import quality
from carelake.llm.byte_dedup import remove_repeated_bytes
from carelake.llm.decontamination import contaminated
from carelake.llm.language_id import held_out, learn_prototypes, predict_language
from carelake.llm.near_dedup import near_duplicates
from carelake.llm.phrases import collocations
from carelake.llm.pieces import decode_texts, encode_texts
from carelake.llm.sharding import shard_rows
from carelake.llm.token_counts import count_tokens, longest_within, n_tokens
from carelake.llm.word_dedup import remove_repeated_passages

SHARDS = 16
#: Tokens that a training example may have.
CONTEXT = 2048


def documents(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", *columns)


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file in ``folder``, by default that named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def word_tokenizer(folder: str | None = None) -> bytes:
    """The tokenizer file for words in ``folder``, by default that named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_bytes()


def byte_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Per document, what is left without 50-byte strings that earlier documents have."""
    out = remove_repeated_bytes(documents(spark, path))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its group of near-duplicates: 85% of three-word shingles in common, directly or in chains."""
    return near_duplicates(documents(spark, path), words=3, percent=85)


def quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its measurements, failed rules and the verdicts of the base and the current policy."""
    rows = quality.ledger(quality.measure(documents(spark, path)))
    verdicts = (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *verdicts, "n_lines", "failed")


def sharding(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its place among 16 equal shards, and its shard if there were one more."""
    return shard_rows(documents(spark, path), [1.0] * SHARDS).withColumn("law", F.lit("key"))


def language_id(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its language as predicted from the text by a model that has not seen the held-out fifth."""
    labelled = documents(spark, path, "lang").where(~held_out(F.col("doc_id")))
    out = predict_language(documents(spark, path), learn_prototypes(labelled))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def piece_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its SentencePiece ids under merge-dropout, and the digest of the text they decode to."""
    model = piece_model()
    out = decode_texts(encode_texts(documents(spark, path), model, dropout=0.1), model)
    return out.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2("decoded", 256).alias("decoded_sha256"))


def passage_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Per document, what is left without passages of 50 words that earlier documents have."""
    out = remove_repeated_passages(documents(spark, path))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def decontamination(spark: SparkSession, path: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how similar the passage is."""
    return contaminated(documents(spark, path), spark.read.parquet(f"{path}/benchmark.parquet"))


def phrases(spark: SparkSession, path: str) -> DataFrame:
    """Per language, the 2,000 phrases whose words stick together most."""
    return collocations(spark.read.parquet(f"{path}/documents.parquet"))


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its number of tokens, whether that is too many, and how many characters would fit."""
    counted = count_tokens(documents(spark, path), word_tokenizer())
    total = n_tokens(F.col("counts"))
    return counted.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > CONTEXT).alias("over_limit"), longest_within(F.col("counts"), CONTEXT).alias("n_chars_within"))
