"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet to the shared checkpoint directory
and read back as the next stage's `docs`. All stages except the last return only `DOCUMENT_COLUMNS`. Every stage
accepts empty input, and null ids, languages and sources stay null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from reelpick.llm import bpe, language_id, minhash, mixing, queries
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.substring_dedup import remove_repeated_words
from reelpick.llm.vocabulary import Vocabulary

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts that are null, ambiguous or have no letters."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language_id.filter_identified(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return minhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, dropping documents that had words and lost all of them."""
    deduped_df = remove_repeated_words(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the mix config. Documents without words are excluded."""
    return mixing.mix(docs.select(*DOCUMENT_COLUMNS), **queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, decoded_sha256) per row. The digest should match that of the input text."""
    vocabulary = Vocabulary.from_file(queries.tokenizer_file(queries.RANK_FILE))
    validation_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.encode(docs, vocabulary, round_trip=True)
        .withColumns(validation_columns)
        .drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = ScratchStorage(spark).table(stage(spark, docs, sf_dir))
    return docs
