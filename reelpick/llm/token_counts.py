"""Count the tokens in each document without materializing its token ids."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from reelpick.llm.arrays import EMPTY_ARRAY
from reelpick.llm.blocks import split_into_blocks, finalize_blocks
from reelpick.llm.pre_tokens import (
    BLOCK_BYTES,
    index_pre_tokens,
    compute_pre_token_values,
)
from reelpick.llm.scratch import ScratchStorage

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceModel:
    """A SentencePiece model that prepends a space to the text and has no piece that crosses a word boundary.

    For such a model, each word with its leading spaces is a pre-token that is tokenized independently of context.
    """

    def __init__(self, path: str | Path):
        self._processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        if self._processor.normalize("a") != f"{SPACE}a" or any(
            SPACE in piece.lstrip(SPACE) for piece in pieces
        ):
            raise ValueError(f"the pieces of {path} can't be counted word by word")

    def pre_tokens(self, text: str) -> list[str]:
        return PRE_TOKEN.findall(self._processor.normalize(text))

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        # The model re-adds the leading space, except for empty input; a lone space counts as one piece.
        words = [word.decode()[1:] for word in pre_tokens.to_pylist()]
        return np.array(
            [
                len(pieces) or 1
                for pieces in self._processor.encode(words, num_threads=1)
            ],
            np.int64,
        )


def count_tokens(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every (doc_id, text) row.

    Each document is reduced to the frequencies of its pre-tokens. The pieces of each distinct pre-token are counted
    once for the whole corpus, joined to those frequencies and summed.

    No BOS or EOS token is added, strings such as `<s>` are ordinary text, and nothing is truncated. Null or empty
    text has zero bytes and zero tokens. Duplicate rows and null ids are preserved. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """

    def count_frequencies(rows: pa.RecordBatch) -> list:
        pre_tokens, slots, lengths = index_pre_tokens(rows["text"], model.pre_tokens)
        # Cells of the sparse document-by-slot matrix are indexed in row-major order.
        cells, frequencies = np.unique(
            np.repeat(np.arange(len(rows)) * len(pre_tokens), lengths) + slots,
            return_counts=True,
        )
        return [pre_tokens, cells, frequencies, rows.select(["doc_id", "n_bytes"])]

    def sum_token_counts(
        pre_tokens,
        cells,
        frequencies,
        rows,
        slots=EMPTY_ARRAY,
        piece_counts=EMPTY_ARRAY,
    ) -> pa.Table:
        doc_indices, slot_indices = np.divmod(cells, len(pre_tokens))
        totals = np.bincount(
            doc_indices,
            frequencies * piece_counts[np.argsort(slots)][slot_indices],
            len(rows),
        )
        return pa.table(
            rows.append_column("n_tokens", pa.array(totals.astype(np.int64)))
        )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    texts = docs.select(col("doc_id").cast("long"), n_bytes, "text")
    blocks = ScratchStorage(docs.sparkSession).blocks(
        split_into_blocks(texts, "text", block_bytes, count_frequencies)
    )
    return finalize_blocks(
        blocks,
        sum_token_counts,
        compute_pre_token_values(blocks, model.count_pieces),
        "doc_id long, n_bytes long, n_tokens long",
    )
