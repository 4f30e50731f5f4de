import random
import re
from itertools import combinations

import pytest
import xxhash

from scentlake.llm import queries, simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=2):
    """Map each fingerprint to its connected component by checking the Hamming distance of every pair."""
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(fingerprint for _, fingerprint in fingerprints)
    for doc_id, fingerprint in fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.build_covering_masks(radius)
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)
    )
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


def test_two_levels_of_covering_masks_bound_bucket_size():
    refined_masks = [
        refined_mask
        for mask in simhash.build_covering_masks(2)
        for refined_mask in simhash.build_covering_masks(2, mask)
    ]
    assert (
        max(2 ** (64 - mask.bit_count()) for mask in refined_masks)
        <= simhash.MAX_BUCKET_SIZE
    )


@pytest.mark.parametrize("max_bucket", [simhash.MAX_BUCKET_SIZE, 40])
def test_grouping_matches_reference_on_dense_cluster(spark, max_bucket):
    rng = random.Random(1)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(500)
    )
    fingerprints = {(0x9F3A_11C4_7B20_55DE ^ mask) - 2**63 for mask in flip_masks} | {
        2**bits - 1 for bits in range(0, 60, 2)
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    groups_df = (
        simhash.group_fingerprints(fingerprints_df, max_bucket=max_bucket)
        .groupBy("group")
        .agg({"fingerprint": "collect_set"})
    )
    assert {frozenset(members) for _, members in groups_df.collect()} == set(
        reference_groups(fingerprints).values()
    )


def test_handles_exact_duplicates_near_duplicates_and_edge_cases(spark):
    base = prose("base", 3_000)
    texts = [
        base,
        base.upper(),
        base + " end",
        "One",
        "one two",
        "É É É",
        "é é é",
        "a\xa0b c",
        "a b c",
    ]
    rows = [
        *enumerate(texts),
        *((doc_id, "the same few words") for doc_id in range(100, 400)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = list(reference_components(rows))
    assert [component_id for _, _, component_id in expected[:4]] == [0, 0, 0, 3]
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in simhash.find_near_duplicates(
            docs_df
        ).collect()
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)

    deduplicated_df = simhash.remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [0, *range(3, 9), 100, 9001, 9004, 9005, 9006, 9006, None]
    assert sort_null_safe(
        deduplicated_df.select("doc_id", "key").collect()
    ) == sort_null_safe((doc_id, "mine") for doc_id in expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_on_sample_documents(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(rows)
    ]
    assert sort_null_safe(
        queries.near_duplicate_groups(spark, small_dir).collect()
    ) == sort_null_safe(expected)
