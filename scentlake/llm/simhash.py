"""Near-duplicate detection by SimHash, with covering locality-sensitive hashing (Pagh, SODA 2016).

Each bit position is assigned a non-zero vector of radius + 1 bits. Each such vector v defines a mask: the positions
whose vectors have an odd inner product with v. For any `radius` positions, some v is orthogonal to all their vectors,
so two fingerprints within the radius match under at least one mask and there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.llm.arrays import sizes_to_group_ids
from scentlake.llm.tables import pack_rows, stored, text_key, unpack_rows
from scentlake.llm.texts import make_text_udf
from scentlake.operators.components import connected_components
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 4_096

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a bigint: the bits set in over half its XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a
    single shingle; a null text or one with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(data or b"", shingle_words)
                for data in texts.to_pylist()
            ],
            pa.int64(),
        )

    return make_text_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks such that fingerprints within the radius that match under `base_mask` also match under one of them."""
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return sorted(
        {
            base_mask
            | sum(
                1 << bit
                for bit in free_bits
                if (vector_by_bit[bit] & v).bit_count() % 2
            )
            for v in vectors
        }
    )


def _as_bigint(mask: int) -> Column:
    return F.lit(mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)).cast(
        "bigint"
    )


def _bucket_fingerprints(
    members: DataFrame, masks: list[int], radius: int, max_bucket: int
) -> DataFrame:
    """Bucket fingerprints that match under a refinement of their current mask, which must be one of `masks`.

    Oversized buckets are split recursively on their unmasked bits. This always terminates, since f free bits
    allow only 2^f distinct fingerprints: at radius 2, the second level leaves 12 free bits.
    """
    child_masks = {mask: build_covering_masks(radius, mask) for mask in masks}
    mask_arrays = F.array(
        *(F.array(*map(_as_bigint, family)) for family in child_masks.values())
    )
    refinements = F.map_from_arrays(
        F.array(*map(_as_bigint, child_masks)), mask_arrays
    )[F.col("mask")]
    entries = members.select("fingerprint", F.explode(refinements).alias("mask"))
    entries = entries.withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    sizes = entries.groupBy("mask", "bucket").count().filter(F.col("count") > 1)

    refined_masks = sorted({mask for family in child_masks.values() for mask in family})
    can_split = any(
        _FINGERPRINT_BITS - mask.bit_count() > max(np.log2(max_bucket), 2**radius)
        for mask in refined_masks
    )
    candidate_buckets = stored(
        sizes.select(
            "mask",
            "bucket",
            ((F.col("count") > max_bucket) & F.lit(can_split)).alias("crowded"),
        )
    )
    entries = entries.join(candidate_buckets, ["mask", "bucket"])
    leaf_groups = entries.filter(~F.col("crowded")).groupBy("mask", "bucket")
    buckets = leaf_groups.agg(F.collect_set("fingerprint").alias("members")).select(
        "members"
    )
    if candidate_buckets.filter("crowded").isEmpty():
        return buckets
    return buckets.union(
        _bucket_fingerprints(
            stored(entries.filter("crowded")), refined_masks, radius, max_bucket
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs and return each element's root, the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's pairs within the radius, with at most one edge per member."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        bucket_ids = np.append(
            sizes_to_group_ids(batch["members"].value_lengths().to_numpy()), -1
        )
        roots = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        offset = 0
        while len(left):
            offset += 1
            left = left[bucket_ids[left] == bucket_ids[left + offset]]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            roots = _union_sets(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add a `group` column to distinct fingerprints: their connected component, with edges for pairs within the radius."""
    members = fingerprints.select("fingerprint", _as_bigint(0).alias("mask"))
    buckets = _bucket_fingerprints(members, [0], radius, max_bucket)
    edges = buckets.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "a bigint, b bigint"
    )
    labelled = fingerprints.join(
        connected_components(edges).toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return stored(labelled.withColumn("group", F.coalesce("group", "fingerprint")))


def _group_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's key and fingerprint, each fingerprint's group, and the key of each group's canonical row."""
    rows = stored(
        docs.select(
            text_key().alias("key"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    groups = group_fingerprints(
        stored(rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))), radius
    )
    return (
        rows,
        groups,
        stored(groups.groupBy("group").agg(F.min("first")["key"].alias("key"))),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest doc_id in its connected component) for each row.

    Fingerprints are connected if their Hamming distance is at most `radius`. They are deduplicated before the search,
    so the number of exact duplicates does not matter. Null texts and texts with no words share fingerprint zero and
    are matched as usual. Duplicate rows each get a result. component_id is null only if every doc_id in the
    component is null.
    """
    rows, groups, canonical_keys = _group_documents(docs, shingle_words, radius)
    components = stored(
        groups.join(canonical_keys, "group").select(
            "fingerprint", F.col("key.doc_id").alias("component_id")
        )
    )
    return rows.join(components, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all its columns: the one with the smallest doc_id.

    Null doc_ids sort last, and ties are broken by a content hash so that the result is deterministic.
    """
    _, _, canonical_keys = _group_documents(docs, shingle_words, radius)
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.to_json(F.col("doc").dropFields("text")))
    )
    rows = pack_rows(docs, key=text_key()).withColumn(
        "place", F.row_number().over(dedup_window)
    )
    return unpack_rows(rows.filter(F.col("place") == 1).join(canonical_keys, "key"))
