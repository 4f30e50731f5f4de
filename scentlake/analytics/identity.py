"""Entity resolution for products with spelling variants or name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.functions.text import trim_and_lower, is_blank
from scentlake.operators.components import connected_components
from scentlake.operators.keyed import with_key_aggregates
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.scratch import materialised


def identity_groups(raw_community: DataFrame) -> DataFrame:
    """Return each product with the smallest product key and the size of its connected component.

    Products are linked if they share a trimmed, lowercased name and brand, or a page URL. Products
    that share a match key are each connected to one representative, rather than pairwise.
    """
    product_pages = materialised(
        raw_community.dropna(subset=PRODUCT_KEY)
        .select(*PRODUCT_KEY, "page_url")
        .distinct()
    )
    node = F.struct(*PRODUCT_KEY)
    name_key = F.array(trim_and_lower("name"), trim_and_lower("brand"))
    url_key = F.when(~is_blank("page_url"), F.array("page_url"))
    match_keys = product_pages.select(
        node.alias("a"),
        F.explode(F.array_compact(F.array(name_key, url_key))).alias("link"),
    )
    edges = with_key_aggregates(match_keys, ["link"], b=F.min("a")).select("a", "b")

    labels = materialised(connected_components(edges))
    groups = with_key_aggregates(
        labels, ["component"], first=F.min("node"), size=F.count("*")
    )
    products = product_pages.select(*PRODUCT_KEY).distinct().withColumn("node", node)
    representative = F.coalesce("first", "node")
    return products.join(groups, "node", "left").select(
        *PRODUCT_KEY,
        representative["name"].alias("group_name"),
        representative["brand"].alias("group_brand"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
