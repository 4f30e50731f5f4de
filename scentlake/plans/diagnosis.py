"""Diagnose why fetched pages yielded no votes or no price. Each page is assigned the first matching outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.extraction import community, results
from scentlake.extraction.elements import Fragment
from scentlake.extraction.markup import materialise_extracted
from scentlake.functions.text import null_as_empty
from scentlake.matching.scoring import candidate_sort_order
from scentlake.matching.targets import prepare_targets
from scentlake.operators.keyed import with_key_aggregates
from scentlake.plans.collection import match_offers
from scentlake.schemas import SEARCH_KEY_SCHEMA, VOTE_COLUMNS

OK = "ok"


def _is_empty_response() -> Column:
    return null_as_empty("html") == ""


def _diagnose_community_pages(pages: DataFrame) -> DataFrame:
    flagged = pages.withColumns(
        {"unanswered": _is_empty_response(), "usable": community.is_usable()}
    )
    page = Fragment.page()
    card = community.CommunityElement.VOTE_CARD
    parsed = community.with_votes(community.parse_pages(flagged)).withColumn(
        "n_cards", F.size(page.all(card))
    )
    outcome = (
        F.when(F.col("unanswered"), "no_response")
        .when(~F.col("usable"), "blocked")
        .when(F.col("n_cards") == 0, "no_cards")
        .when(
            F.size(page.all(card, community.CommunityElement.VOTE_BLOCK)) == 0,
            "unrendered",
        )
        .when(
            F.size(F.array_compact(F.map_values("label_votes"))) < len(VOTE_COLUMNS),
            "incomplete",
        )
    )
    metadata_columns = {
        "source": F.lit("community"),
        "page_id": F.col("fetch_id"),
        "sought": F.array("page_url"),
    }
    return parsed.withColumns({**metadata_columns, "outcome": outcome.otherwise(OK)})


def _diagnose_search_pages(
    pages: DataFrame, catalogue: DataFrame, terms: DataFrame
) -> DataFrame:
    flagged = pages.select(
        "search_id",
        *SEARCH_KEY_SCHEMA,
        "html",
        _is_empty_response().alias("unanswered")
    )
    parsed = materialise_extracted(results.SearchResultElement.parse(flagged))
    offers = match_offers(
        results.split_parsed_cards(parsed, ["search_id", "entry_id"]), catalogue, terms
    )
    best_offer_has_price = F.min_by(
        F.col("price_raw").isNotNull(), F.struct(*candidate_sort_order())
    ).alias("priced")
    best_offers = offers.groupBy("search_id").agg(best_offer_has_price)
    entries = prepare_targets(catalogue).select("entry_id", F.lit(True).alias("listed"))

    n_cards = F.size(Fragment.page().all(results.SearchResultElement.CARD)).alias(
        "n_cards"
    )
    card_counts = parsed.select("search_id", *SEARCH_KEY_SCHEMA, "unanswered", n_cards)
    outcome = (
        F.when(F.col("unanswered"), "no_response")
        .when(F.col("n_cards") == 0, "no_cards")
        .when(F.col("listed").isNull(), "no_entry")
        .when(F.col("priced").isNull(), "no_match")
        .when(~F.col("priced"), "no_price")
    )
    request_key = F.array(F.col("entry_id").cast("string"), "country")
    metadata_columns = {
        "source": F.lit("listings"),
        "page_id": F.col("search_id"),
        "sought": request_key,
    }
    joined = card_counts.join(entries, "entry_id", "left").join(
        best_offers, "search_id", "left"
    )
    return joined.withColumns({**metadata_columns, "outcome": outcome.otherwise(OK)})


def diagnose_pages(
    community_pages: DataFrame,
    search_pages: DataFrame,
    catalogue: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Return each page's source, page_id, scrape_date, n_cards and outcome, and whether a retry recovered it."""
    columns = ["source", "page_id", "scrape_date", "n_cards", "outcome"]
    diagnoses = _diagnose_community_pages(community_pages), _diagnose_search_pages(
        search_pages, catalogue, terms
    )
    pages = materialise_extracted(
        DataFrame.union(*(df.select(*columns, "sought") for df in diagnoses)).fillna(
            {"n_cards": 0}
        )
    )
    is_ok = F.col("outcome") == OK
    last_ok_page_id = F.max(F.when(is_ok, F.col("page_id")))
    pages_with_last_ok = with_key_aggregates(
        pages, ["source", "scrape_date", "sought"], last_ok=last_ok_page_id
    )
    is_recovered = F.coalesce(
        ~is_ok & (F.col("page_id") < F.col("last_ok")), F.lit(False)
    )
    return pages_with_last_ok.select(*columns, is_recovered.alias("recovered"))
