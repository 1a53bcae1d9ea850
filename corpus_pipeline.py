"""From raw documents to packed training sequences, in five stages.

A stage takes the session, the documents that the stage before it kept, and the folder of input tables, and returns
a DataFrame. Its result is written and read again before the next stage starts, so a lost executor never sends the
work back to the beginning. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfold.llm.decontaminate import find_benchmark
from rollfold.llm.encode import free_name
from rollfold.llm.near_text import without_near_duplicates
from rollfold.llm.packing import pack_documents
from rollfold.llm.quality import fit_neighbours, score_quality
from rollfold.llm.secrets import without_secrets
from rollfold.session import new_run_dir, read_table, stage

# Documents are cut into pieces of 2,048 tokens, and a sequence takes 4,096. It holds at most 64 pieces, and at most the
# attention cost of a full piece and a half-full one, so that steps of training take about as long.
PIECE_TOKENS, SEQUENCE_TOKENS, SEQUENCE_DOCUMENTS = 2048, 4096, 64
SEQUENCE_COST = PIECE_TOKENS**2 * 5 // 4


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    model = fit_neighbours(docs, read_table(spark, folder, "labels"))
    score = free_name(docs.columns, "score")
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = free_name(docs.columns, "items")
    return find_benchmark(docs, read_table(spark, folder, "benchmark"), items).where(F.size(items) == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials, keys and tokens in the texts; all documents stay."""
    clean = without_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences, and keep the token ids of each piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), SEQUENCE_TOKENS,
                          SEQUENCE_DOCUMENTS, SEQUENCE_COST, keep_ids=True, max_piece=PIECE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder`` and return the packed pieces."""
    out = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), f"{out}/{name}")
    return docs
