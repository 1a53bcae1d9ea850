"""Each operator of this package applied to a whole folder of input tables.

A function takes the Spark session and the folder that holds ``documents.parquet`` and the other tables.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.llm.alignment import align_documents, with_link_counts
from rollfold.llm.decontaminate import find_benchmark
from rollfold.llm.near_text import classes
from rollfold.llm.near_vectors import link_vectors
from rollfold.llm.packing import pack_documents
from rollfold.llm.personal_data import find_personal_data
from rollfold.llm.perspectives import render_perspectives
from rollfold.llm.phrases import collocations
from rollfold.llm.pieces import decode_pieces, encode_pieces
from rollfold.llm.quality import fit_neighbours, score_quality
from rollfold.llm.secrets import find_secrets
from rollfold.llm.token_counts import count_tokens
from rollfold.llm.token_records import build_index, with_starts, write_records
from rollfold.session import new_run_dir, read_table, stage


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary records, read them back, and list each document's place."""
    out, tokenizer = new_run_dir(spark, "token-records"), _tokenizer("byte_bpe_50k.json")
    write_records(read_table(spark, folder, "documents"), tokenizer, f"{out}/records")
    index = with_starts(build_index(spark, f"{out}/records", f"{out}/index", tokenizer))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "n_bytes")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document, and mark those over 1,024."""
    return count_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find email and network addresses, card and phone numbers in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from the side of each participant."""
    return render_perspectives(read_table(spark, folder, "conversations"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials, keys and signed tokens in every document."""
    return find_secrets(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold passages of benchmark items, one row per document and item."""
    found = find_benchmark(read_table(spark, folder, "documents").select("doc_id", "text"),
                           read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from two thirds of the labels; the others are held out to judge it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_neighbours(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into its class of near-duplicates."""
    return classes(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more, and group them by their links."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """List the 2,000 closest phrases of two to four words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens that two tokenizers give each document, and tell how common its links are in all documents."""
    aligned = align_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stage(aligned.select("*", groups).drop("groups"), new_run_dir(spark, "aligned-tokens"))  # the checksum alone is moved on
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a sentencepiece model, decode it again, and give checksums of both."""
    model = _tokenizer("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
