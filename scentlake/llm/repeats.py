"""Exact substring deduplication: remove every byte window that occurs more than once in the corpus.

A suffix array of the whole corpus does not fit in one task, so windows are sharded to co-locate equal ones:

1. The *anchor* of a window is the minimum hash of its shorter, fixed-length substrings (a minimizer). Equal windows
   have equal anchors. Adjacent windows usually do too, and the text covered by such a run of windows is a *piece*.
2. A piece whose anchor occurs once cannot contain a repeated window, and is never extracted from its text.
3. Identical pieces are counted and deduplicated.
4. The remaining pieces are grouped by anchor into shards. Equal windows are adjacent in a shard's suffix array.
5. The pieces of a skewed anchor (too frequent for one shard) are resharded recursively with longer anchors. An
   anchor eventually covers a whole window, so the recursion always terminates. Such pieces are highly similar,
   and duplicates within one task are resolved locally, before any shuffle.

Anchors only determine where windows are compared. A hash collision costs time but never changes the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    sizes_to_group_ids,
    batch_slices,
    ranges,
    find_true_runs,
)
from scentlake.llm.spans import merge_spans
from scentlake.llm.suffix_array import build_plcp_array, build_suffix_array
from scentlake.llm.tables import (
    materialise_and_clean_up,
    pack_rows,
    stored,
    text_key,
    unpack_rows,
)
from scentlake.llm.texts import byte_lengths, concat_bytes, split_text_batches
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

WINDOW_BYTES = 400
MAX_PIECES_PER_ANCHOR = 2_000

# Sized so that each step's arrays fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 17
_SHARD_BYTES = 1 << 19
# Each resharding pass shortens the runs of windows by this factor.
_NARROWING = 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMAINDER_TYPE = pa.struct(
    {
        "removed_spans": pa.list_(_SPAN_TYPE),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of the given length using prefix doubling."""
    hashed_length = min(length, 8)
    blocks = np.ndarray(
        len(data) - hashed_length + 1, "<u8", data + bytes(8), strides=1
    )
    hashes = (blocks << np.uint64(64 - 8 * hashed_length)) * _ODD_MULTIPLIER
    while True:
        hashes ^= hashes >> np.uint64(29)
        hashes *= _ODD_MULTIPLIER
        if hashed_length == length:
            return hashes
        step = min(hashed_length, length - hashed_length)
        hashes = hashes[:-step] * _ODD_MULTIPLIER + hashes[step:]
        hashed_length = hashed_length + step


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_first_occurrences(
    data: bytes, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return, for each piece, the index of the first piece in the batch with the same bytes."""
    _, anchor_ids, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    first_indices, seen = np.arange(len(anchors)), {}
    for piece_idx in np.flatnonzero(counts[anchor_ids] > 1).tolist():
        first_indices[piece_idx] = seen.setdefault(
            data[starts[piece_idx] : ends[piece_idx]], piece_idx
        )
    return first_indices


def _locate_pieces(
    batches: Iterator[pa.RecordBatch], window: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield (key, anchor, start, end, weight) for each piece, using anchors `slack` bytes shorter than a window.

    Identical pieces are deduplicated within each batch. The spans they cover are already known to be repeated,
    and are emitted as rows with weight 0.
    """
    for batch in split_text_batches(batches, _HASH_BATCH_BYTES):
        data, offsets = concat_bytes(batch["text"])
        hashes = _hash_substrings(data + bytes(window), window - slack).view(np.int64)
        anchors = _sliding_minima(hashes, slack + 1)
        past_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = run_start_mask(anchors)
        is_boundary[offsets] = is_boundary[past_last_window] = True
        bounds = np.flatnonzero(is_boundary)
        # A run that extends past the substring that produced its anchor may repeat internally, so count it twice.
        weights = np.ones(len(bounds), np.int8)
        overrun_positions = np.flatnonzero(
            (hashes[: len(data)] == anchors[:-1]) & ~is_boundary[1:]
        )
        weights[np.searchsorted(bounds, overrun_positions, "right") - 1] = 2

        run_rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        pieces_per_run = np.where(
            bounds[:-1] < past_last_window[run_rows],
            (np.diff(bounds) + slack) // (slack + 1),
            0,
        )
        run_ids = sizes_to_group_ids(pieces_per_run)
        starts = bounds[run_ids] + ranges(np.zeros_like(run_rows), pieces_per_run) * (
            slack + 1
        )
        ends = np.minimum(starts + slack, bounds[run_ids + 1] - 1) + window
        piece_rows = run_rows[run_ids]
        first_indices = _find_first_occurrences(data, anchors[starts], starts, ends)
        unique_indices = np.unique(first_indices)
        is_repeated = np.bincount(first_indices)[first_indices] > 1
        repeat_starts, repeat_stops = find_true_runs(
            is_repeated, np.flatnonzero(run_start_mask(piece_rows))
        )
        for first, last, weight in (
            (unique_indices, unique_indices, weights[run_ids[unique_indices]]),
            (repeat_starts, repeat_stops - 1, 0),
        ):
            yield pa.record_batch(
                {
                    "key": batch["key"].take(piece_rows[first]),
                    "anchor": anchors[starts[first]],
                    "start": (starts[first] - offsets[piece_rows[first]]).astype(
                        np.int32
                    ),
                    "end": (ends[last] - offsets[piece_rows[first]]).astype(np.int32),
                    "weight": np.full(len(first), weight, np.int8),
                }
            )


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's piece locations into one row per piece, including its bytes."""
    for batch in split_text_batches(batches):
        data, offsets = concat_bytes(batch["text"])
        piece_rows = sizes_to_group_ids(batch["pieces"].value_lengths().to_numpy())
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        starts, ends = (
            (offsets[piece_rows] + pieces[name].to_numpy()).tolist()
            for name in ("start", "end")
        )
        texts = pa.array(
            [data[start:end] for start, end in zip(starts, ends)], pa.binary()
        )
        yield pieces.append_column("key", batch["key"].take(piece_rows)).append_column(
            "text", texts
        )


def _find_repeats_in_shard(pieces: pa.BinaryArray, window: int) -> pa.RecordBatch:
    """Return (text, start, end) for each span of a piece covered by windows that repeat within the shard."""
    data, offsets = concat_bytes(pieces)
    shard = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(shard)
    prefix_groups = np.cumsum(
        (build_plcp_array(shard, suffix_array) < window)[suffix_array]
    )
    is_window_start = np.zeros(len(shard), bool)
    is_window_start[ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    ranks = np.flatnonzero(is_window_start[suffix_array])
    matches = np.flatnonzero(np.diff(prefix_groups[ranks]) == 0)
    is_repeated = np.zeros(len(shard), bool)
    is_repeated[suffix_array[ranks[matches]]] = is_repeated[
        suffix_array[ranks[matches + 1]]
    ] = True

    starts, stops = find_true_runs(is_repeated, offsets)
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    start, end = (
        (bound - offsets[piece_indices]).astype(np.int32)
        for bound in (starts, stops + window - 1)
    )
    return pa.record_batch(
        {"text": pieces.take(piece_indices), "start": start, "end": end}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows, each holding one anchor's pieces, into shards and search each shard for repeats."""
    for batch in batches:
        groups = batch["pieces"]
        bounds = sizes_to_offsets(byte_lengths(groups.flatten()))[
            sizes_to_offsets(groups.value_lengths().to_numpy())
        ]
        for row_slice in batch_slices(np.diff(bounds), _SHARD_BYTES):
            yield _find_repeats_in_shard(groups[row_slice].flatten(), window)


def _key_field_ddl(texts: DataFrame) -> str:
    return f"key {texts.schema['key'].dataType.simpleString()}"


def _find_candidate_pieces(
    texts: DataFrame, locations: DataFrame, max_pieces: float
) -> DataFrame:
    """Return pieces whose anchor occurs more than once. `crowded` flags skewed anchors, which exceed `max_pieces`."""
    anchor_counts = (
        locations.groupBy("anchor")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") > 1)
    )
    repeated_anchors = stored(
        anchor_counts.select("anchor", (F.col("n") > max_pieces).alias("crowded"))
    )
    piece = F.struct("anchor", "crowded", "start", "end")
    candidates = (
        locations.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(F.collect_set(piece).alias("pieces"))
    )
    schema = f"anchor bigint, crowded boolean, start int, end int, {_key_field_ddl(texts)}, text binary"
    return stored(texts.join(candidates, "key").mapInArrow(_extract_pieces, schema))


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, max_pieces: int
) -> DataFrame:
    """Return (key, start, end) spans, possibly overlapping, that together cover the repeated windows in `texts`."""
    schema = (
        f"{_key_field_ddl(texts)}, anchor bigint, start int, end int, weight tinyint"
    )
    locations = stored(
        texts.mapInArrow(partial(_locate_pieces, window=window, slack=slack), schema)
    )
    pieces = _find_candidate_pieces(
        texts, locations.filter(F.col("weight") > 0), max_pieces if slack else math.inf
    )
    distinct_pieces = stored(
        pieces.groupBy("anchor", "crowded", "text").agg(
            (F.count("*") > 1).alias("copied")
        )
    )
    digest = F.unhex(F.sha2("text", 256)).alias("key")

    spans = distinct_pieces.filter("copied").select(
        digest, F.lit(0).alias("start"), F.length("text").alias("end")
    )
    groups = distinct_pieces.filter(~F.col("crowded")).groupBy("anchor")
    groups = groups.agg(
        F.collect_list("text").alias("pieces"), F.bool_and("copied").alias("settled")
    )
    unresolved = groups.filter(~F.col("settled")).select("pieces")
    shard_spans = unresolved.mapInArrow(
        partial(_search_shards, window=window), "text binary, start int, end int"
    )
    spans = spans.unionByName(shard_spans.select(digest, "start", "end"))
    skewed_pieces = distinct_pieces.filter("crowded")
    if not skewed_pieces.isEmpty():
        sorted_pieces = skewed_pieces.sortWithinPartitions("anchor").select(
            digest, "text"
        )
        resharded_spans = _find_repeated_spans(
            sorted_pieces, window, slack // _NARROWING, max_pieces
        )
        spans = spans.unionByName(
            _merge_spans_by_key(resharded_spans).select("key", F.inline("spans"))
        )

    piece_offsets = pieces.select(
        F.col("key").alias("owner"), F.col("start").alias("offset"), digest
    )
    absolute_bounds = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    local_spans = locations.filter(F.col("weight") == 0).select("key", "start", "end")
    return (
        piece_offsets.join(spans, "key")
        .select(F.col("owner").alias("key"), *absolute_bounds)
        .unionByName(local_spans)
    )


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        merge_spans(F.col("start"), F.col("end")).alias("spans")
    )


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    """Remove the spans from a text. They must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
    segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    kept_text = "".join(segment.decode(errors="ignore") for segment in segments)
    return {
        "removed_spans": spans,
        "kept_bytes": b"".join(segments),
        "kept_text": kept_text,
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts, spans)
    return pa.array(
        (
            (
                _remove_spans(text.as_py(), row_spans.as_py())
                if row_spans.is_valid
                else None
            )
            for text, row_spans in rows
        ),
        _REMAINDER_TYPE,
    )


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that also occurs elsewhere, in the same text or another.

    Returns every row of `docs` (doc_id, text) with three added columns, which replace any of the same name:

    - removed_spans: the maximal removed spans, as byte offsets with exclusive ends.
    - kept_bytes: the exact remaining bytes.
    - kept_text: those bytes decoded as text, dropping partial characters at span boundaries.

    Windows may overlap but never cross documents. All occurrences are removed, including the first, and duplicate
    rows count as repeats. A text shorter than a window is unchanged; a null text stays null with empty kept_bytes.
    doc_id may be null or duplicated. `max_pieces_per_anchor` bounds the shard size and does not affect the result.
    """
    texts = docs.select(text_key().alias("key"), F.col("text").cast("binary"))
    spans = materialise_and_clean_up(
        lambda: _merge_spans_by_key(
            _find_repeated_spans(texts, window, window * 3 // 4, max_pieces_per_anchor)
        )
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch,
        "removed_spans array<struct<start int, end int>>, kept_bytes binary, kept_text string",
    )
    rows = pack_rows(docs, key=text_key()).join(spans, "key", "left")
    text_bytes = F.col("doc.text").cast("binary")
    rows = rows.select(
        "doc",
        remove_spans_udf(F.when(F.col("spans").isNotNull(), text_bytes), "spans").alias(
            "rest"
        ),
    )
    results = {
        "removed_spans": F.coalesce("rest.removed_spans", F.array()),
        "kept_bytes": F.coalesce("rest.kept_bytes", text_bytes, F.lit(b"")),
        "kept_text": F.coalesce("rest.kept_text", "doc.text"),
    }
    return unpack_rows(rows, **results)
