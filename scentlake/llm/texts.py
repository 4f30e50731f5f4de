"""Convert Arrow batches of text to NumPy arrays of bytes, words and per-word character n-grams."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scentlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    batch_slices,
    find_true_runs,
)
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

# Texts are processed in chunks of this size to bound a task's arrays. Only a single oversized text can exceed it.
PORTION_BYTES = 2 << 20


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps each non-word byte to a space."""
    return b"".join(
        byte.lower() if is_word_byte(byte) else b" "
        for byte in (bytes([code]) for code in range(256))
    )


# Translation tables that define word characters. Non-ASCII characters always count as part of a word.
NON_SPACE = _build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)
ALPHABETIC = _build_translation_table(lambda byte: byte.isalpha() or not byte.isascii())


class Words(NamedTuple):
    """Tokenised texts: `ids[offsets[n]:offsets[n + 1]]` are the words of text n, as indices into `vocabulary`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> "Words":
        """Return a copy with a Unicode-lowercased vocabulary. Requires valid UTF-8 and may create duplicate entries."""
        return self._replace(
            vocabulary=pc.utf8_lower(self.vocabulary.cast(pa.string()))
        )

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter the texts to the words selected by `vocabulary_mask`."""
        word_mask = vocabulary_mask[self.ids]
        new_ids = np.cumsum(vocabulary_mask) - 1
        return Words(
            self.vocabulary.filter(vocabulary_mask),
            new_ids[self.ids[word_mask]],
            sizes_to_offsets(word_mask)[self.offsets],
        )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets. Nulls are treated as empty."""
    return b"".join(texts.cast(pa.binary()).drop_null().to_pylist()), sizes_to_offsets(
        byte_lengths(texts)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenise the texts using one of the translation tables above."""
    raw_bytes, offsets = concat_bytes(texts)
    data = np.frombuffer(raw_bytes.translate(translation_table), np.uint8)
    is_word_byte = data != ord(" ")
    starts, ends = find_true_runs(is_word_byte, offsets)
    encoded = to_binary_array(
        data[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class Ngrams(NamedTuple):
    """Character n-grams of one size, each with its word index, 64-bit hash, and whether it is a prefix or suffix."""

    size: int
    words: np.ndarray
    hashes: np.ndarray
    is_affix: np.ndarray


def character_ngrams(words: pa.StringArray, sizes: range) -> Iterator[Ngrams]:
    """Yield the character n-grams of each word after padding it with a space on both sides."""
    padded, _ = concat_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    characters = np.frombuffer(padded.decode().encode("utf-32-le"), np.uint32)
    word_ids = sizes_to_group_ids(pc.utf8_length(words).to_numpy() + 2)
    is_boundary = characters == ord(" ")
    hashes = np.zeros(len(characters), np.uint64)
    for size in range(1, max(sizes) + 1):
        first = slice(max(len(characters) - size + 1, 0))
        last = slice(size - 1, None)
        hashes = (hashes[first] + characters[last]) * np.uint64(0x9E3779B97F4A7C15)
        if size in sizes:
            valid_starts = np.flatnonzero(word_ids[first] == word_ids[last])
            yield Ngrams(
                size,
                word_ids[valid_starts],
                hashes[valid_starts],
                (is_boundary[first] | is_boundary[last])[valid_starts],
            )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` bytes in its text column, or a single row."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in batch_slices(byte_lengths(batch["text"]), max_bytes)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    max_bytes: int = PORTION_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in batch_slices(byte_lengths(texts), max_bytes)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)
