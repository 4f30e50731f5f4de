"""An exact Jaccard similarity self-join that avoids comparing all pairs.

Items are sorted by ascending frequency. Two sets can only be similar if their first few shared items
appear early in both (prefix filtering; Xiao et al., WWW 2008; Wang, Li and Feng, SIGMOD 2012), so
sets are joined only on signatures, which are combinations of their rarest items.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.operators.keyed import with_key_aggregates
from scentlake.operators.skew import salted_join
from scentlake.sources.scratch import materialised

# Sets up to these sizes use three- and two-item signatures, which unrelated sets rarely share. Larger sets would
# have too many combinations, so they use single items to keep the signature count linear in the set size.
MAX_SIZE_FOR_TRIPLES = 16
MAX_SIZE_FOR_PAIRS = 64


def _sort_items_by_rarity(sets: DataFrame) -> DataFrame:
    """Sort each set's items rarest first, and add a 64-bit fingerprint with one bit flipped per item."""
    members = sets.select("set_id", F.explode("items").alias("item"))
    item_counts = with_key_aggregates(members, ["item"], count=F.count("*"))
    return item_counts.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias("items"),
        F.bit_xor(F.expr("shiftleft(1L, hash(item))")).alias("fingerprint"),
    )


def _generate_prefix_combinations(
    sorted_sets: DataFrame, min_overlap_ratio: Fraction, length: int
) -> DataFrame:
    """Generate a signature for each `length`-item combination in the prefix determined by `min_overlap_ratio`.

    `reach` is an upper bound on the overlap if those items are the first ones shared.
    """
    size = F.size("items")
    min_overlap = F.ceil(
        size * min_overlap_ratio.numerator / min_overlap_ratio.denominator
    ).cast("int")
    prefix = F.transform(
        F.slice("items", 1, size - min_overlap + length), lambda item: F.xxhash64(item)
    )
    prefixes = sorted_sets.select(
        "set_id", size.alias("size"), "fingerprint", prefix.alias("prefix")
    )
    combinations = prefixes.select(
        "*", F.posexplode("prefix").alias("place_0", "item_0")
    )
    for step in range(1, length):
        preceding_items = F.slice("prefix", 1, F.col(f"place_{step - 1}"))
        combinations = combinations.select(
            "*", F.posexplode(preceding_items).alias(f"place_{step}", f"item_{step}")
        )
    signature = F.xxhash64(*(f"item_{step}" for step in range(length)))
    max_overlap = length - 1 + F.col("size") - F.col("place_0")
    return combinations.select(
        signature.alias("signature"),
        "set_id",
        "size",
        "fingerprint",
        max_overlap.alias("reach"),
    )


def generate_signatures(
    sorted_sets: DataFrame, min_overlap_ratio: Fraction, min_size_ratio: Fraction
) -> DataFrame:
    """Generate the signatures that join each set to candidates at least `min_size_ratio` times its size.

    The smaller set of a pair determines the number of items per signature.
    """
    size = F.size("items")
    sets_for_triples = sorted_sets.filter(
        size <= MAX_SIZE_FOR_TRIPLES // min_size_ratio
    )
    sets_for_pairs = sorted_sets.filter(
        (size > MAX_SIZE_FOR_TRIPLES) & (size <= MAX_SIZE_FOR_PAIRS // min_size_ratio)
    )
    tiers = {
        3: sets_for_triples,
        2: sets_for_pairs,
        1: sorted_sets.filter(size > MAX_SIZE_FOR_PAIRS),
    }
    return reduce(
        DataFrame.union,
        (
            _generate_prefix_combinations(sets, min_overlap_ratio, length)
            for length, sets in tiers.items()
        ),
    )


def _suffix_join_columns(suffix: str, signatures: DataFrame) -> DataFrame:
    return signatures.toDF(
        "signature",
        *(f"{column}_{suffix}" for column in ("set", "size", "fingerprint", "reach")),
    )


def _meets_jaccard_threshold(
    threshold: Fraction, n_shared: Column, size_sum: Column
) -> Column:
    """Check n_shared / union size >= threshold, cross-multiplying to avoid rounding error."""
    return (
        n_shared * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one (set_a, set_b, n_shared, similarity) row per pair with Jaccard similarity of at least `threshold`.

    `sets` needs a unique `set_id` and `items`, an array of distinct values long enough that any
    similar set shares at least three of them. Callers should deduplicate identical sets first.
    """
    sorted_sets = materialised(_sort_items_by_rarity(sets))
    larger = _suffix_join_columns(
        "a", generate_signatures(sorted_sets, threshold, threshold)
    )
    # The smaller set of a pair has a higher minimum overlap ratio, so it needs fewer signatures.
    smaller = _suffix_join_columns(
        "b",
        generate_signatures(sorted_sets, 2 * threshold / (1 + threshold), Fraction(1)),
    )
    joined = salted_join(larger, smaller, ["signature"], "inner", salt_by=["set_b"])

    size_sum = F.col("size_a") + F.col("size_b")
    fingerprint_bound = (
        size_sum
        - F.bit_count(F.col("fingerprint_a").bitwiseXOR(F.col("fingerprint_b")))
    ) / 2
    a_is_larger = (F.col("size_a") > F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("set_a") > F.col("set_b"))
    )
    filtered = joined.filter(
        _meets_jaccard_threshold(
            threshold, F.least("reach_a", "reach_b", fingerprint_bound), size_sum
        )
        & a_is_larger
    )

    candidates = filtered.select("set_a", "set_b").distinct()
    for side in "ab":
        candidates = candidates.join(
            sorted_sets.select("set_id", "items").toDF(f"set_{side}", side),
            f"set_{side}",
        )
    n_shared = F.size(F.array_intersect("a", "b"))
    size_sum = F.size("a") + F.size("b")
    return candidates.filter(
        _meets_jaccard_threshold(threshold, n_shared, size_sum)
    ).select(
        "set_a",
        "set_b",
        n_shared.alias("n_shared"),
        (n_shared / (size_sum - n_shared)).alias("similarity"),
    )
