"""Positional inverted index with phrase and proximity search.

The index is partitioned by document into segments of bounded size, so even the most frequent term's postings are
evenly distributed. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    batch_slices,
    ranges,
    records,
)
from scentlake.llm.tables import stored, text_key
from scentlake.llm.texts import ALPHANUMERIC, split_words, split_text_batches
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

SEGMENT_BYTES = 4 << 20
PHRASES_PER_BLOCK = 200_000

_CANDIDATES_PER_BATCH = 1 << 20
# Within a task, each posting is packed into one integer: term id * _TERM_STRIDE + position in the segment.
_TERM_STRIDE = 1 << 32


def words(text: Column) -> Column:
    """Tokenize text into words, using the same normalization as the index."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _build_posting_lists(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in enumerate(
        split_text_batches(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        tokens = split_words(batch["text"], ALPHANUMERIC)
        positions = np.sort(
            tokens.ids.astype(np.int64) * _TERM_STRIDE + np.arange(len(tokens.ids))
        ).astype(np.int32)
        counts = np.bincount(tokens.ids)
        offsets = sizes_to_offsets(counts)
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        terms = pa.table(
            {
                "term": tokens.vocabulary,
                "frequency": counts,
                "gaps": to_list_array(offsets, gaps),
            }
        )
        doc_metadata = pa.table(
            {
                "documents": to_list_array(
                    [0, len(batch)], records(key=batch["key"], n_words=tokens.counts)
                )
            }
        )
        rows = pa.concat_tables([terms, doc_metadata], promote_options="default")
        yield from rows.add_column(
            0, "segment", pa.repeat(segment_id, len(rows))
        ).to_batches()


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build an inverted index of all words in `docs` (doc_id, text) and materialize it for repeated searches.

    Each segment has one row per term, with its frequency and delta-encoded positions. Positions run continuously
    across the segment's documents. An additional metadata row with a null term lists those documents.
    """
    texts = docs.select(text_key().alias("key"), F.col("text").cast("binary"))
    document_type = (
        f"struct<key {texts.schema['key'].dataType.simpleString()}, n_words bigint>"
    )
    schema = f"segment bigint, term binary, frequency bigint, gaps array<int>, documents array<{document_type}>"
    return stored(
        texts.mapInArrow(
            partial(_build_posting_lists, segment_bytes=segment_bytes), schema
        )
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return key and n_words for every indexed document."""
    return index.filter(F.col("term").isNull()).select(F.inline("documents"))


class _Segment:
    """A subset of one segment's posting lists, decoded into a single sorted array."""

    def __init__(self, rows: pa.Table):
        self.documents = rows["documents"].combine_chunks().flatten()
        self.document_offsets = sizes_to_offsets(
            self.documents.field("n_words").to_numpy()
        )
        rows = rows.filter(rows["term"].is_valid())
        self.terms = rows["term"].combine_chunks()
        self.frequencies = rows["frequency"].to_numpy()
        self.offsets = sizes_to_offsets(self.frequencies)
        prefix_sums = sizes_to_offsets(
            rows["gaps"].combine_chunks().flatten().to_numpy()
        )
        bases = (
            np.arange(len(self.terms)) * _TERM_STRIDE - prefix_sums[self.offsets[:-1]]
        )
        # Append a sentinel that belongs to no term, so a search past the last posting stays in bounds.
        self.postings = np.append(
            prefix_sums[1:] + np.repeat(bases, self.frequencies),
            (len(self.terms) + 1) * _TERM_STRIDE,
        )

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a far out-of-range value if none."""
        return (
            self.postings[
                np.searchsorted(self.postings, term_ids * _TERM_STRIDE + positions)
            ]
            - term_ids * _TERM_STRIDE
        )

    def before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before the given position, or a far out-of-range value if none."""
        return (
            self.postings[
                np.searchsorted(self.postings, term_ids * _TERM_STRIDE + positions) - 1
            ]
            - term_ids * _TERM_STRIDE
        )

    def match(
        self, phrases: np.ndarray, pivots: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first position and last position of each phrase match.

        `phrases` is a matrix of term ids with one phrase per row. Matching starts from each row's pivot column.
        """
        pivot_terms = phrases[np.arange(len(phrases)), pivots]
        rows = sizes_to_group_ids(self.frequencies[pivot_terms])
        starts = (
            self.postings[
                ranges(self.offsets[pivot_terms], self.frequencies[pivot_terms])
            ]
            % _TERM_STRIDE
            - pivots[rows]
        )
        for word_offsets in self.frequencies[phrases].argsort(axis=1).T:
            expected = starts + word_offsets[rows]
            within_slop = (
                self.at_or_after(phrases[rows, word_offsets[rows]], expected - slop)
                <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # Every word is within `slop` of its expected position. Expand from the pivot to find the shortest ordered match.
        first = starts + pivots[rows]
        last = starts + pivots[rows]
        for word_idx in range(phrases.shape[1]):
            extend_right = (word_idx > pivots[rows]) & (
                last < self.document_offsets[-1]
            )
            last[extend_right] = self.at_or_after(
                phrases[rows[extend_right], word_idx], last[extend_right] + 1
            )
        for word_idx in reversed(range(phrases.shape[1])):
            extend_left = (
                (word_idx < pivots[rows])
                & (first >= 0)
                & (first < self.document_offsets[-1])
            )
            first[extend_left] = self.before(
                phrases[rows[extend_left], word_idx], first[extend_left]
            )
        is_match = (self.document_at(first) == self.document_at(last)) & (
            last - first < phrases.shape[1] + slop
        )
        is_match &= last < self.document_offsets[-1]
        return rows[is_match], first[is_match], last[is_match]

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_offsets, positions, "right") - 1


def _search_segment(postings: pa.Table, probes: pa.Table, slop: int) -> pa.Table:
    segment = _Segment(postings)
    phrases = probes["phrase"].combine_chunks()
    pivots = probes["pivot"].to_numpy()
    tokens = pc.split_pattern(phrases.cast(pa.binary()), " ")
    term_ids = (
        pc.index_in(tokens.flatten(), segment.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = tokens.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    matches = [np.zeros((3, 0), np.int64)]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = term_ids[offsets[rows, None] + np.arange(length)]
        has_all_terms = (matrix >= 0).all(axis=1)
        rows = rows[has_all_terms]
        matrix = matrix[has_all_terms]
        for batch in batch_slices(
            segment.frequencies[term_ids[offsets[rows] + pivots[rows]]],
            _CANDIDATES_PER_BATCH,
        ):
            matched_rows, first, last = segment.match(
                matrix[batch], pivots[rows[batch]], slop
            )
            matches.append([rows[batch][matched_rows], first, last])

    rows, first, last = np.concatenate(matches, axis=1)
    doc_indices = segment.document_at(first)
    keys = segment.documents.field("key").take(doc_indices)
    doc_starts = segment.document_offsets[doc_indices]
    return pa.table(
        {
            "key": keys,
            "phrase": phrases.take(rows),
            "first_word": first - doc_starts,
            "last_word": last - doc_starts,
        }
    )


def search(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    phrases_per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Return key, phrase, first_word and last_word (0-based) for every match of each distinct phrase.

    A phrase is the output of `words` joined by single spaces. It matches where its words occur in order within one
    document, with at most `slop` intervening words in total. With slop, each occurrence of the phrase's rarest word
    (the first, on ties) yields the shortest match around it. Null and empty phrases match nothing.

    Each phrase probes only the segments that contain its rarest word. Within a segment, its posting lists are shifted
    by their offset in the phrase and intersected, shortest first. Phrases are hashed into blocks, so a task processes
    only one segment and one block at a time.
    """
    phrases = stored(phrases.select("phrase").filter(F.col("phrase") != "").distinct())
    n_blocks = max(math.ceil(phrases.count() / phrases_per_block), 1)
    block = F.pmod(F.hash("phrase"), F.lit(n_blocks)).alias("block")
    terms = phrases.select(
        "phrase",
        F.posexplode(F.split("phrase", " ").cast("array<binary>")).alias(
            "pivot", "term"
        ),
    )
    term_blocks = stored(
        terms.select("term", block)
        .distinct()
        .groupBy("term")
        .agg(F.collect_list("block").alias("blocks"))
    )
    query_postings = index.join(term_blocks, "term")

    frequencies = stored(
        query_postings.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    )
    rarest = F.min(F.struct("frequency", "pivot", "term")).alias("rarest")
    pivots = terms.join(frequencies, "term", "left").groupBy("phrase").agg(rarest)
    pivots = stored(
        pivots.filter(F.col("rarest.frequency") > 0).select(
            "phrase", "rarest.pivot", "rarest.term"
        )
    )
    probes = index.join(pivots, "term").select(
        F.col("segment").alias("visited"), block, "phrase", "pivot"
    )

    doc_metadata = index.filter(F.col("term").isNull()).withColumn(
        "blocks", F.sequence(F.lit(0), F.lit(n_blocks - 1))
    )
    postings = (
        query_postings.unionByName(doc_metadata)
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    key_type = get_indexed_documents(index).schema["key"].dataType.simpleString()
    cogrouped = postings.groupBy("segment", "block").cogroup(
        probes.groupBy("visited", "block")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_segment(left, right, slop),
        f"key {key_type}, phrase string, first_word bigint, last_word bigint",
    )
