"""Brand price premiums, estimated by ridge regression of log price on rating, scent family and brand.

All coefficients except the intercept have a unit L2 penalty. Each product has one brand, so the brand coefficients
can be eliminated in closed form. That leaves a sparse system in the intercept, rating and family coefficients.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.operators.linear_system import conjugate_gradient
from scentlake.sources.scratch import materialise_small

L2_PENALTY = 1.0

_INTERCEPT_TERM = "constant"


def _explode_control_terms(term_col: str, value_col: str) -> Column:
    """Explode each product into its three non-brand design matrix entries: intercept, rating and family."""
    family = F.concat(F.lit("family="), F.lower(F.coalesce("family", F.lit(""))))
    entries = [
        F.lit(_INTERCEPT_TERM),
        F.lit(1.0),
        F.lit("rating"),
        F.col("rating"),
        family,
        F.lit(1.0),
    ]
    return F.stack(F.lit(3), *entries).alias(term_col, value_col)


def estimate_brand_premiums(products: DataFrame) -> DataFrame:
    """Return each brand's price ratio to all products, and its premium after controlling for family and rating."""
    training = products.dropna(subset=["price_per_ml", "rating"])
    training = materialise_small(
        training.select(
            "brand", "brand_origin", "family", "rating", F.ln("price_per_ml").alias("y")
        )
    )
    # The intercept is unpenalised, so centring improves conditioning without changing the other coefficients.
    means = (
        training.agg(F.avg("rating").alias("rating"), F.avg("y").alias("y"))
        .fillna(0.0)
        .first()
        .asDict()
    )
    centred = training.withColumns(
        {name: F.col(name) - mean for name, mean in means.items()}
    )
    level, value, level_sum, y, penalised_count = map(
        F.col, ("level", "value", "load", "y", "mass")
    )

    brands = centred.groupBy("brand", "brand_origin").agg(
        F.count("*").alias("n_products"), F.sum(y).alias("y")
    )
    brands = materialise_small(
        brands.withColumn("mass", F.col("n_products") + L2_PENALTY)
    )
    design = centred.select("*", _explode_control_terms("term", "level"))
    brand_terms = design.groupBy("brand", "term").agg(
        F.sum(level).alias("load"), F.sum(level * y).alias("moment")
    )
    brand_terms = materialise_small(brand_terms.join(brands, "brand"))
    term_pairs = design.select(
        "*", _explode_control_terms("other", "other_level")
    ).groupBy("term", "other")
    is_penalised = (F.col("term") == F.col("other")) & (
        F.col("term") != _INTERCEPT_TERM
    )
    entry = F.sum(level * F.col("other_level")) + L2_PENALTY * is_penalised.cast("int")
    gram = materialise_small(term_pairs.agg(entry.alias("entry")))

    def compute_brand_adjustments(vector: DataFrame) -> DataFrame:
        """Return the part of each brand's effect explained by the control coefficients in `vector`."""
        return (
            brand_terms.join(vector, "term")
            .groupBy("brand")
            .agg(F.sum(level_sum * value / penalised_count).alias("explained"))
        )

    def matvec(vector: DataFrame) -> DataFrame:
        gram_product = gram.join(vector, "term").select(
            F.col("other").alias("term"), (F.col("entry") * value).alias("value")
        )
        return gram_product.union(
            brand_terms.join(compute_brand_adjustments(vector), "brand").select(
                "term", -level_sum * F.col("explained")
            )
        )

    rhs = F.sum(F.col("moment") - level_sum * y / penalised_count).alias("target")
    reduced = brand_terms.groupBy("term").agg(
        rhs, F.sum(level_sum**2 / penalised_count).alias("absorbed")
    )
    system = reduced.join(gram.filter(F.col("term") == F.col("other")), "term")
    solution = conjugate_gradient(
        system.selectExpr("term", "entry - absorbed AS diagonal", "target"), matvec
    )
    return brands.join(compute_brand_adjustments(solution), "brand").select(
        "brand",
        "brand_origin",
        "n_products",
        F.exp(y / F.col("n_products")).alias("raw_ratio"),
        F.exp(y / penalised_count - F.col("explained")).alias("premium"),
    )
