"""Page extraction jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.extraction import community, offers, results
from scentlake.extraction.markup import materialise_extracted
from scentlake.functions.columns import lookup
from scentlake.sources.inputs import read_for_parsing


def _read_community_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "community_pages").select(
        "fetch_id", "html"
    )


def _parse_usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.parse_pages(
        _read_community_pages(spark, data_dir).filter(community.is_usable())
    )


def _read_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.split_cards(
        read_for_parsing(spark, data_dir, "search_pages"), keep=["search_id"]
    )


def community_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usable community pages and extract their rating, votes, launch year, family and gender.

    Returns one row per fetch, with values as displayed on the page. Blocked responses and stubs have
    usable set to false and null fields.
    """
    flagged_df = _read_community_pages(spark, data_dir).withColumn(
        "usable", community.is_usable()
    )
    parsed_df = community.parse_pages(
        flagged_df.withColumn("html", F.when(F.col("usable"), F.col("html")))
    )
    return materialise_extracted(
        community.with_basic_fields(parsed_df).select(
            "fetch_id", "usable", *community.BASIC_FIELDS
        )
    )


def community_page_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sentiment, season and time-of-day vote counts from each usable community page.

    Returns one row per page and label found. The site renders the vote cards late, so a page may be
    missing either or both.
    """
    pages_df = community.with_votes(_parse_usable_pages(spark, data_dir))
    votes_df = pages_df.select(
        "fetch_id", F.inline(F.map_entries("label_votes")).alias("label", "n_votes")
    )
    card_by_label = {
        label: card
        for card, (_, labels) in community.VOTE_CARDS.items()
        for label in labels
    }
    return materialise_extracted(
        votes_df.select(
            "fetch_id",
            "label",
            lookup(card_by_label, F.col("label")).alias("card"),
            "n_votes",
        )
    )


def community_page_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the note pyramid, main accords and perfumers from each usable community page.

    Each field is a comma-separated list in page order. Pages without a pyramid often list their notes
    in the description, which is used as a fallback.
    """
    pages_df = community.with_composition(_parse_usable_pages(spark, data_dir))
    return materialise_extracted(
        pages_df.select("fetch_id", *community.COMPOSITION_FIELDS)
    )


def page_currency_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every price mentioned in the text of a community page, with its surrounding context.

    Used to assess whether these pages could be an additional source of prices. Blocked responses are
    searched too.
    """
    return materialise_extracted(
        offers.extract_price_mentions(_read_community_pages(spark, data_dir))
    )


def page_retailer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links to shops or offers from community pages.

    A link matches if its URL or text contains "buy", "shop", "price" or "offer". link_no is its
    position among all links on the page.
    """
    return materialise_extracted(
        offers.extract_shop_links(_read_community_pages(spark, data_dir))
    )


def search_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, badges, text, star rating and review count from each search result card.

    Returns one row per card, numbered from 0 in page order, with text as displayed. These fields are
    the input to the matcher.
    """
    cards_df = results.with_reviews(
        results.with_title(_read_result_cards(spark, data_dir))
    )
    text_columns = ["title", "badge_texts", "card_text", "rating_text", "review_text"]
    return materialise_extracted(
        cards_df.select("search_id", "card_pos", *text_columns)
    )


def search_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price from each search result card and record which part of the card it came from.

    A card can show strikethrough, per-ounce and other sellers' prices alongside the actual price. source
    is the highest-priority location that contained a price: featured, plain, secondary or any.
    """
    return materialise_extracted(
        results.with_price(_read_result_cards(spark, data_dir)).select(
            "search_id", "card_pos", "source", "price_raw"
        )
    )
