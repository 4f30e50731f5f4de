"""Product similarity based on shared fragrance notes.

Products with identical notes share a note set hash (the `recipe` column), so each note set is compared only once.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.functions.numbers import TOLERANCE
from scentlake.functions.text import trim_and_lower
from scentlake.operators.running import with_range_buckets, with_preceding_aggregates
from scentlake.operators.set_similarity import find_similar_sets
from scentlake.operators.skew import salted_join
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.scratch import materialised, materialise_small

MIN_NOTES = 4
MIN_SIMILARITY = Fraction(3, 5)
MAX_PRICE_RATIO = 0.5
MAX_ALTERNATIVES = 3

_BLOCK_KEY = ["recipe", "bit", "block"]


def _with_note_set_hash(products: DataFrame) -> DataFrame:
    eligible = products.filter(F.size("notes") >= MIN_NOTES)
    return materialised(
        eligible.withColumn("recipe", F.md5(F.array_join("notes", ",")))
    )


def _find_similar_note_sets(products: DataFrame) -> DataFrame:
    """Return recipe, other_recipe, n_shared and similarity for each unique similar pair, including self-pairs."""
    note_sets = products.select("recipe", "notes").distinct()
    self_pairs = note_sets.select(
        "recipe", F.col("recipe").alias("other_recipe"), F.size("notes"), F.lit(1.0)
    )
    pairs = self_pairs.union(
        find_similar_sets(note_sets.toDF("set_id", "items"), MIN_SIMILARITY)
    )
    return pairs.toDF("recipe", "other_recipe", "n_shared", "similarity")


def find_similar_pairs(profiles: DataFrame) -> DataFrame:
    """Return all unique pairs of products that share most of their notes, with no false negatives."""
    products = _with_note_set_hash(profiles.select(*PRODUCT_KEY, "notes"))
    pairs = _find_similar_note_sets(products)
    for hash_col, product_col in (("recipe", "one"), ("other_recipe", "other")):
        members = products.select(
            F.col("recipe").alias(hash_col), F.struct(*PRODUCT_KEY).alias(product_col)
        )
        pairs = salted_join(pairs, members, [hash_col], "inner", salt_by=[product_col])
    unique_pairs = pairs.filter(
        (F.col("recipe") != F.col("other_recipe")) | (F.col("one") < F.col("other"))
    )
    sides = {"a": F.least("one", "other"), "b": F.greatest("one", "other")}
    key_columns = [
        key[column].alias(f"{column}_{side}")
        for side, key in sides.items()
        for column in PRODUCT_KEY
    ]
    return unique_pairs.select(*key_columns, "n_shared", "similarity")


def _assign_blocks(ranked: DataFrame, is_request: bool) -> DataFrame:
    """Explode offers into one row per block they belong to, or requests into one row per block within budget.

    An offer is within budget if fewer offers of its note set precede it than precede the request. At the
    most significant bit where those counts differ, the offer has a 0 and the request a 1, so that bit
    position and the higher bits identify the only block on which the two rows join.
    """
    bit_positions = F.explode(
        F.sequence(F.lit(0), F.length(F.bin("cheaper_total")) - 1)
    )
    exploded = ranked.filter(F.col("is_request") == is_request).withColumn(
        "bit", bit_positions
    )
    exploded = exploded.filter(F.bit_get("cheaper", "bit") == int(is_request))
    return exploded.withColumn("block", F.expr("shiftright(cheaper, bit + 1)"))


def _prune_block_candidates(offers: DataFrame) -> DataFrame:
    """Keep the offers in each block that could rank in the top results after excluding any one brand."""
    for keys, max_rank in (
        (["brand_key"], MAX_ALTERNATIVES),
        ([], 2 * MAX_ALTERNATIVES),
    ):
        rank = F.row_number().over(
            Window.partitionBy(*_BLOCK_KEY, *keys).orderBy(*PRODUCT_KEY)
        )
        offers = (
            offers.withColumn("rank", rank)
            .filter(F.col("rank") <= max_rank)
            .drop("rank")
        )
    return offers.select(
        *_BLOCK_KEY,
        *(
            F.col(name).alias(f"other_{name}")
            for name in (*PRODUCT_KEY, "brand_key", "price")
        ),
    )


def _build_candidate_queries(products: DataFrame) -> DataFrame:
    """Build one request per product and similar note set with an offer within budget, keyed by that note set."""
    directions = F.array_distinct(
        F.array(F.array("recipe", "other_recipe"), F.array("other_recipe", "recipe"))
    )
    directed_pairs = _find_similar_note_sets(products).select(
        F.explode(directions).alias("way"), "similarity"
    )
    min_prices = products.groupBy(F.col("recipe").alias("wanted")).agg(
        F.min("price").alias("lowest_price")
    )
    candidate_sets = directed_pairs.selectExpr(
        "way[0] AS recipe", "way[1] AS wanted", "similarity"
    ).join(min_prices, "wanted")
    requests = salted_join(
        candidate_sets, products.drop("notes"), ["recipe"], "inner", salt_by=PRODUCT_KEY
    )

    budget = F.col("price") * (MAX_PRICE_RATIO + TOLERANCE)
    rekeyed = requests.filter(F.col("lowest_price") <= budget).withColumns(
        {"recipe": F.col("wanted"), "at": budget}
    )
    return rekeyed.drop("wanted", "lowest_price")


def find_cheaper_alternatives(priced_profiles: DataFrame) -> DataFrame:
    """For each product, return the exact top three similar products from other brands at half its price or less.

    To avoid a pairwise join, each product generates one request with its budget per similar note
    set. That set's offers are ranked by price, and those within budget are split into a few blocks
    with power-of-two sizes. A request joins only to each block's top candidates, so the cost stays
    near linear even when many products have the same notes and price.
    """
    priced = priced_profiles.dropna(subset="price_per_ml")
    products = _with_note_set_hash(
        priced.select(
            *PRODUCT_KEY,
            trim_and_lower("brand").alias("brand_key"),
            F.col("price_per_ml").alias("price"),
            "notes",
        )
    )
    offers = products.drop("notes").withColumns(
        {"at": F.col("price"), "is_request": F.lit(False)}
    )
    combined = offers.unionByName(
        _build_candidate_queries(products).withColumn("is_request", F.lit(True)),
        allowMissingColumns=True,
    )
    bucketed = materialise_small(
        with_range_buckets(
            materialised(combined), ["recipe", "at", "is_request", *PRODUCT_KEY]
        )
    )
    sort_columns = ["at", "is_request", *PRODUCT_KEY]
    is_offer = (~F.col("is_request")).cast("int")
    ranked = materialise_small(
        with_preceding_aggregates(
            bucketed,
            ["recipe"],
            sort_columns,
            F.col("stretch"),
            True,
            cheaper=(F.sum, is_offer),
        )
    )
    block_candidates = materialise_small(
        _prune_block_candidates(_assign_blocks(ranked, is_request=False))
    )
    matches = _assign_blocks(ranked, is_request=True).join(block_candidates, _BLOCK_KEY)
    cross_brand_matches = matches.filter(F.col("brand_key") != F.col("other_brand_key"))
    alternatives = cross_brand_matches.withColumn(
        "price_ratio", F.col("other_price") / F.col("price")
    )

    rank_window = Window.partitionBy(*PRODUCT_KEY).orderBy(
        F.desc("similarity"), "other_name", "other_brand"
    )
    top_alternatives = alternatives.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= MAX_ALTERNATIVES)
    return top_alternatives.select(
        *PRODUCT_KEY, "place", "other_name", "other_brand", "similarity", "price_ratio"
    )
