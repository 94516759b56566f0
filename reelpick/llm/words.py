"""Whitespace tokenization: a word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from reelpick.llm.arrays import hash_slices, to_bytes

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to a single space and trim the text. Null becomes an empty string."""
    return coalesce(trim(regexp_replace(text, WHITE_SPACE, " ")), lit(""))


class Words(NamedTuple):
    """The words of a batch of texts. Word `i` is `data[starts[i]:ends[i]]`."""

    data: np.ndarray
    byte_offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)


def find_words(texts: pa.Array) -> Words:
    data, offsets = to_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends)
