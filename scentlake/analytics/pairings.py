"""Frequent itemset mining for pairs and triples of scent notes.

Uses the level-wise Apriori algorithm (Agrawal and Srikant, VLDB 1994): an itemset can only be frequent if its subsets
are, so each product's candidates are generated only by joining two of its frequent itemsets from the previous level.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.skew import salted_join
from scentlake.sources.scratch import materialised, materialise_small

MIN_PRODUCTS = 3
MIN_SUPPORT_DENOMINATOR = 1_000


def _find_frequent_itemsets(candidates: DataFrame, min_support: int) -> DataFrame:
    """Return pairing, chance, n_products and n_brands for itemsets found in at least `min_support` products."""
    by_brand = candidates.groupBy("pairing", "chance", "brand").agg(
        F.sum("weight").alias("weight")
    )
    agg_exprs = F.sum("weight").alias("n_products"), F.count("*").alias("n_brands")
    counts = by_brand.groupBy("pairing", "chance").agg(*agg_exprs)
    return materialise_small(counts.filter(F.col("n_products") >= min_support))


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Self-join each transaction's itemsets on all but the last note. Salting splits large transactions over tasks."""
    itemsets = materialised(
        itemsets.withColumn("stem", F.slice("pairing", 1, F.size("pairing") - 1))
    )
    suffixes = itemsets.select(
        "recipe", "stem", F.element_at("pairing", -1).alias("note"), "last_share"
    )
    joined = salted_join(
        itemsets.drop("last_share"),
        suffixes,
        ["recipe", "stem"],
        "inner",
        salt_by=["note"],
    )
    candidate_columns = {
        "pairing": F.array_append("pairing", F.col("note")),
        "chance": F.col("chance") * F.col("last_share"),
    }
    return (
        joined.filter(F.element_at("pairing", -1) < F.col("note"))
        .withColumns(candidate_columns)
        .drop("stem", "note")
    )


def find_frequent_note_sets(
    profiles: DataFrame,
    min_products: int = MIN_PRODUCTS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find note pairs and triples in at least `min_products` products and with support >= 1 / `support_denominator`.

    lift is the ratio of an itemset's observed frequency to that expected if its notes were independent.
    """
    transactions = (
        profiles.filter(F.size("notes") > 0)
        .groupBy("brand", "notes")
        .agg(F.count("*").alias("weight"))
    )
    transactions = materialised(
        transactions.withColumn(
            "recipe", F.unhex(F.md5(F.to_json(F.struct("brand", "notes"))))
        )
    )
    total_products = transactions.agg(F.sum("weight")).first()[0] or 1
    min_support = max(min_products, math.ceil(total_products / support_denominator))

    notes = transactions.select(
        "recipe", "brand", "weight", F.explode("notes").alias("note")
    )
    frequent_notes = (
        notes.groupBy("note")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") >= min_support)
    )
    note_share = F.col("n") / total_products
    singletons = notes.join(materialise_small(frequent_notes), "note").withColumns(
        {"chance": note_share, "last_share": note_share}
    )
    candidate_pairs = _generate_candidate_itemsets(
        singletons.withColumn("pairing", F.array("note")).drop("note", "n")
    )
    pairs = _find_frequent_itemsets(candidate_pairs, min_support)
    triples = _find_frequent_itemsets(
        _generate_candidate_itemsets(
            candidate_pairs.join(pairs, "pairing", "left_semi")
        ),
        min_support,
    )
    return pairs.union(triples).select(
        F.array_join("pairing", ", ").alias("pairing"),
        F.size("pairing").alias("n_notes"),
        "n_products",
        "n_brands",
        (F.col("n_products") / total_products / F.col("chance")).alias("lift"),
    )
