"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword, and each bit has a linear classifier over hashed byte n-grams. The predicted
language is the one whose codeword minimizes the loss against the classifier outputs, with each bit weighted by its
accuracy on that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding").
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelpick.llm.arrays import release_memory
from reelpick.operators.arrays import from_matrix, to_matrix
from reelpick.operators.ranking import top_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 1024
MIN_MARGIN = 0.05

FEATURE_BITS = 13
LONGEST_NGRAM = 4
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
RIDGE_PENALTY = 0.1
TEXTS_PER_BATCH = 128

# Map ASCII digits, punctuation and whitespace to a space, since they carry little information about the language.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    `codewords` (+1 or -1) and `reliability` have shape (languages, bits); `classifiers` has shape (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and its margin, from 0 (tie) to 1 (no loss), per row of `outputs`."""
        positive_loss, negative_loss = (
            np.maximum(1 - sign * outputs, 0) ** 2 for sign in (1, -1)
        )
        losses = np.einsum(
            "tb,lb->tl", positive_loss, self.reliability * (self.codewords > 0)
        )
        losses += np.einsum(
            "tb,lb->tl", negative_loss, self.reliability * (self.codewords < 0)
        )
        if len(self.languages) == 1:
            return np.zeros(len(outputs), np.int64), np.ones(len(outputs))
        best_loss, second_loss = np.sort(losses, axis=1)[:, :2].T
        return losses.argmin(axis=1), (second_loss - best_loss) / np.maximum(
            second_loss + best_loss, 1e-12
        )


def train(
    labelled: DataFrame, shards: int = 8, rows_per_shard: int = 1024, seed: int = 0
) -> LanguageModel:
    """Fit a model on a seeded sample of at most `shards * rows_per_shard` untruncated texts from (text, lang) rows.

    Each shard is balanced across languages, and one task fits all bit classifiers on it by ridge regression. The final
    model averages the per-shard models. Rows with a null language or no letters are ignored, and duplicate texts count
    once. If no rows remain, the model has no languages and predicts `und` for every text.
    """
    valid_df = labelled.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(LETTER)
    )
    valid_df = valid_df.withColumn("lot", xxhash64(lit(seed), "text"))
    max_languages = min(MAX_LANGUAGES, rows_per_shard)
    counts = dict(
        sorted(
            valid_df.groupBy("lang")
            .agg(approx_count_distinct("lot"))
            .limit(max_languages + 1)
            .collect()
        )
    )
    if len(counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    codewords = make_codewords(len(counts))
    if not counts:
        return LanguageModel(
            [], codewords, np.zeros((2**FEATURE_BITS, codewords.shape[1])), codewords
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("label", "ascending"), ("lot", "ascending")])
        features = ngram_features(shard["text"].combine_chunks())
        release_memory()
        matrices = _fit_bit_classifiers(features, np.asarray(shard["label"]), codewords)
        columns = [
            shard["shard"][:1],
            *(from_matrix(matrix.reshape(1, -1)) for matrix in matrices),
        ]
        return pa.table(columns, ["shard", "classifiers", "accuracy"])

    sample = _sample_training_shards(
        valid_df, counts, shards, rows_per_shard // len(counts)
    )
    shard_models = sample.groupBy("shard").applyInArrow(
        fit_shard, "shard int, classifiers array<float>, accuracy array<double>"
    )
    shard_models = shard_models.toArrow().sort_by("shard")
    classifiers = (
        to_matrix(shard_models["classifiers"])
        .mean(axis=0)
        .reshape(-1, codewords.shape[1])
    )
    accuracy = to_matrix(shard_models["accuracy"]).mean(axis=0).reshape(codewords.shape)
    return LanguageModel(
        list(counts),
        codewords,
        classifiers,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def identify_language(
    text: Column | str, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> Column:
    """Return a (lang_pred, score, ambiguous) struct predicted from the full text, independently of other rows.

    `score` is the margin between the two nearest codewords, from 0 to 1, and `ambiguous` is true when it is below
    `min_margin`. Ties go to the language whose name sorts first. A text that is null or has no letters is labelled
    `und` with score 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        valid_rows = (
            np.flatnonzero(pc.match_substring_regex(texts, LETTER).fill_null(False))
            if model.languages
            else []
        )
        for start in range(0, len(valid_rows), TEXTS_PER_BATCH):
            batch_rows = valid_rows[start : start + TEXTS_PER_BATCH]
            outputs = np.array(
                [
                    row @ model.classifiers
                    for row in ngram_features(texts.take(batch_rows))
                ],
                np.float64,
            )
            labels[batch_rows], scores[batch_rows] = model.decode(outputs)
        names = pa.array([*model.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, scores, scores < min_margin], ["lang_pred", "score", "ambiguous"]
        )

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(predict, batches)

    return language(text)


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows of `docs`, unchanged, where the language of `text` is neither undetermined nor ambiguous.

    A model with no languages can't classify anything, so it only filters out texts with no letters.
    """
    valid_df = docs.filter(col("text").rlike(LETTER))
    return (
        valid_df.filter(~identify_language("text", model, min_margin)["ambiguous"])
        if model.languages
        else valid_df
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix in which any two rows differ in at least half their bits.

    Uses an exhaustive code (one bit per binary split) for up to seven languages, and Hadamard matrix rows for more.
    """
    if num_languages <= 7:
        rows = (1 << np.arange(num_languages)) >> 1
        matrix_order = 2 ** max(num_languages - 1, 1)
    else:
        rows = np.arange(num_languages)
        matrix_order = 2 ** (num_languages - 1).bit_length()
    return 1.0 - 2.0 * (
        np.bitwise_count(rows[:, None] & np.arange(1, matrix_order)) % 2
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit-length feature vector per text: the square roots of its relative hashed n-gram frequencies."""
    features = np.zeros((len(texts), 2**FEATURE_BITS), np.float32)
    for row, text in zip(
        features, pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ):
        letters = np.frombuffer(b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8)
        letters = letters[
            np.concatenate([[True], (letters[1:] != 0x20) | (letters[:-1] != 0x20)])
        ].astype(np.uint32)
        hashes = [letters * NGRAM_MULTIPLIER]
        for offset in range(1, LONGEST_NGRAM):
            hashes.append((hashes[-1][:-1] + letters[offset:]) * NGRAM_MULTIPLIER)
        buckets = np.concatenate(hashes) >> (32 - FEATURE_BITS)
        row[:] = np.bincount(buckets, minlength=len(row))
        row /= len(buckets)
    return np.sqrt(features, out=features)


def _sample_training_shards(
    valid_df: DataFrame, counts: dict[str, int], shards: int, rows_per_language: int
) -> DataFrame:
    """Return a stratified (shard, label, lot, text) sample with up to `rows_per_language` rows per language and shard.

    Languages with too few rows to fill every shard are oversampled by reusing their samples across shards.
    """
    sampling_plan = [
        (
            lang,
            label,
            min(shards, math.ceil(count / rows_per_language)),
            2 * shards * max(rows_per_language, 16) / count,
        )
        for label, (lang, count) in enumerate(counts.items())
    ]
    sampling_plan = valid_df.sparkSession.createDataFrame(
        pa.table(list(zip(*sampling_plan)), ["lang", "label", "hands", "rate"])
    )
    sampled = valid_df.join(broadcast(sampling_plan), "lang").filter(
        col("lot") / 2.0**64 + 0.5 < col("rate")
    )
    sampled = (
        sampled.select("label", "hands", "lot", "text")
        .distinct()
        .withColumn("hand", pmod("lot", "hands"))
    )
    capped = top_per_group(sampled, ["label", "hand"], ["lot"], rows_per_language)
    shard = explode(sequence("hand", lit(shards - 1), "hands").cast("array<int>"))
    return capped.select(shard.alias("shard"), "label", "lot", "text").repartition(
        4 * shards, "shard"
    )


def _fit_bit_classifiers(
    features: np.ndarray, labels: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge classifier per bit and return the weights and the smoothed leave-one-out accuracy per language."""
    targets = codewords[labels]
    class_masks = labels == np.arange(len(codewords))[:, None]
    class_sizes = class_masks.sum(axis=1)
    inverse = np.linalg.inv(
        features @ features.T
        + np.diag(RIDGE_PENALTY * class_sizes[labels] / class_sizes.max())
    )
    dual_coef = inverse @ targets
    loo_predictions = targets - dual_coef / np.diag(inverse)[:, None]
    accuracy = (class_masks @ (loo_predictions * targets > 0).astype(float) + 1) / (
        class_sizes[:, None] + 2
    )
    return features.T @ dual_coef.astype(np.float32), accuracy
