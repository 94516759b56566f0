"""Queries that take (spark, data_dir), run a corpus operator on its full table and return per-row results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    try_element_at,
)

from reelpick.llm import bpe, language_id, minhash, mixing, nearest_neighbours, warc
from reelpick.llm.embedding_dedup import find_near_duplicate_vectors
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.substring_dedup import remove_repeated_words
from reelpick.llm.suffix_dedup import remove_repeated_bytes
from reelpick.llm.token_counts import PieceModel, count_tokens
from reelpick.llm.vocabulary import Vocabulary
from reelpick.llm.words import normalize_whitespace
from reelpick.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIX_CONFIG = {
    "weights": mixing.round_robin_weights(5, 2, 1),
    "budget": 1.5,
    "max_passes": 2,
}
LANGUAGE_FOLDS = 5
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    model = PieceModel(tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_CONFIG`, with its source's size and target."""
    share = col("shares")[0]
    return mixing.allocate_samples(
        read_table(spark, data_dir, "documents"), **MIX_CONFIG
    ).select(
        "doc_id",
        "size",
        share["source_size"].alias("source_size"),
        share["target"].alias("target"),
        (col("size") * col("copies")).alias("taken"),
        "source",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents, and all with a null id, are held out of training."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0, lit(True)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.train(docs.filter(~col("held_out")))
    return docs.withColumn(
        "found", language_id.identify_language("text", model)
    ).select("doc_id", "held_out", "found.*")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read them back, returning each one's resolved payload size, digest and revisit target."""
    warc_dir = new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        try_element_at("headers", lit("warc-page-id")).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(
        ScratchStorage(spark).table(records), "page_id", *payload_cols
    ).select(
        "page_id",
        *(coalesce(f"revisited.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        col("revisited.page_id").alias("refers_to"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and summarize the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every 20-word window, and summarize the result per document."""
    deduped_df = remove_repeated_words(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalize_whitespace("text")).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using MinHash over four-word shingles."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHashParams(shingle_words=4)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster among embeddings with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by `QUERY_ID_STRIDE`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours.search(
        nearest_neighbours.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
