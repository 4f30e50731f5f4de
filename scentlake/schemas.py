"""Input table schemas and column groups shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ColumnTypes = dict[str, str]

PRODUCT_KEY = ["name", "brand"]
SERIES_KEY = [*PRODUCT_KEY, "country"]
LISTING_KEY = ["scrape_date", "country", *PRODUCT_KEY]
COMMUNITY_KEY = ["scrape_date", *PRODUCT_KEY]
MERGED_KEY = ["listing_row_id", "community_row_id"]

SENTIMENTS = ["love", "like", "ok", "dislike", "hate"]
SEASONS = ["spring", "summer", "fall", "winter"]
TIMES_OF_DAY = ["day", "night"]

# Maps each community vote label to its count column.
VOTE_COLUMNS = {
    **{label: f"votes_{label}" for label in SENTIMENTS},
    **{label: f"season_{label}" for label in SEASONS},
    **{label: f"wear_{label}" for label in TIMES_OF_DAY},
}
NOTE_LEVELS = ["top", "middle", "base"]
NOTE_COLUMNS = [f"{level}_notes" for level in NOTE_LEVELS]
SCENT_COLUMNS = ["family", "main_accords", "perfumers", *NOTE_COLUMNS]


def _string_columns(*names: str) -> ColumnTypes:
    return dict.fromkeys(names, "string")


LISTING_SNAPSHOT_SCHEMA = {
    "scrape_date": "date",
    **_string_columns(
        "country",
        "currency",
        "name",
        "brand",
        "category",
        "price_raw",
        "bottle_size_raw",
    ),
    **_string_columns(
        "store_rating_raw",
        "store_reviews_raw",
        "title_raw",
        "listing_url",
        "availability",
    ),
}
COMMUNITY_SNAPSHOT_SCHEMA = {
    "scrape_date": "date",
    **_string_columns(
        "name",
        "brand",
        "category",
        "page_url",
        "year_raw",
        "gender_raw",
        "family",
        "rating_raw",
        "votes_raw",
    ),
    **_string_columns(
        *(f"{column}_raw" for column in NOTE_COLUMNS), "main_accords_raw", "perfumers"
    ),
    **_string_columns(*(f"{column}_raw" for column in VOTE_COLUMNS.values())),
}
CATALOGUE_ENTRY_SCHEMA = {
    **_string_columns("name", "brand", "category", "page_url", "search_text"),
    "bottle_ml": "int",
    "size_ml": "int",
    "size_text": "string",
    "size_alternatives": "array<int>",
    "size_strict": "boolean",
}
INGEST_METADATA_SCHEMA = {"row_id": "bigint", "saved_at": "timestamp"}
SEARCH_KEY_SCHEMA = {"entry_id": "bigint", "country": "string", "scrape_date": "date"}

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "raw_listings": {**INGEST_METADATA_SCHEMA, **LISTING_SNAPSHOT_SCHEMA},
    "raw_community": {**INGEST_METADATA_SCHEMA, **COMMUNITY_SNAPSHOT_SCHEMA},
    "catalogue": {"entry_id": "bigint", **CATALOGUE_ENTRY_SCHEMA},
    "community_pages": {
        "fetch_id": "bigint",
        "scrape_date": "date",
        **_string_columns("page_url", "html"),
    },
    "search_pages": {
        "search_id": "bigint",
        **SEARCH_KEY_SCHEMA,
        **_string_columns("search_url", "html"),
    },
    "search_cards": {
        "card_id": "bigint",
        **SEARCH_KEY_SCHEMA,
        "card_pos": "int",
        "title": "string",
        "badge_texts": "array<string>",
        **_string_columns("card_text", "price_text", "rating_text", "review_text"),
    },
    "card_labels": {"card_id": "bigint", "is_match": "boolean"},
    "landed_files": {
        "file_id": "bigint",
        **_string_columns("kind", "file_name", "file_text"),
    },
    "fx_rates": {"rate_date": "date", "currency": "string", "rate_to_eur": "double"},
    "fx_feeds": {"feed_id": "bigint", "fetched_at": "timestamp", "xml_text": "string"},
    "brand_origins": _string_columns("brand_key", "origin"),
    "match_terms": _string_columns("term", "kind"),
}


def to_ddl(layout: ColumnTypes) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in layout.items())


def with_missing_columns(df: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Add any columns in `layout` that are missing from `df` as typed nulls."""
    existing = set(df.columns)
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in layout.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df
