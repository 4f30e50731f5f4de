"""Extract fields from product pages on the community site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.extraction.elements import (
    Fragment,
    PageElement,
    join_with_commas,
    first_where,
)
from scentlake.extraction.markup import Selector
from scentlake.functions.parsing import parse_abbreviated_count
from scentlake.functions.text import (
    OPTIONAL_SPACES,
    WORD_END,
    WORD_START,
    first_match,
    trimmed,
)
from scentlake.schemas import NOTE_LEVELS, SEASONS, SENTIMENTS, TIMES_OF_DAY

# Pages shorter than this, or missing the description id, are blocked responses or stubs.
MIN_PAGE_LENGTH = 5000
DESCRIPTION_ID = "perfume-description-content"

# Regex for each target gender, in order of precedence.
GENDER_PHRASES = {
    "unisex": "for women and men|for men and women",
    "female": "for women",
    "male": "for men",
}

# Maps each vote card to its heading text and vote labels.
VOTE_CARDS = {
    "rating": ("rating", SENTIMENTS),
    "wear": ("when to wear", SEASONS + TIMES_OF_DAY),
}

BASIC_FIELDS = ["rating_raw", "votes_raw", "year_raw", "family", "gender_raw"]
COMPOSITION_FIELDS = [
    *(f"{level}_notes_raw" for level in NOTE_LEVELS),
    "main_accords_raw",
    "perfumers",
]


class CommunityElement(PageElement):
    """Selectors for the community site. Update these when the site layout changes."""

    DESCRIPTION = Selector(attribute="id", pattern=f"^{DESCRIPTION_ID}$")
    RATING = Selector(attribute="itemprop", pattern="^ratingValue$")
    RATING_COUNT = Selector(attribute="itemprop", pattern="^ratingCount$")
    VOTE_CARD = Selector(classes="tw-rating-card")
    VOTE_HEADING = Selector(classes="tw-rating-card-label")
    VOTE_BLOCK = Selector("div", "flex-col items-center")
    VOTE_COUNT = Selector("span", "tabular-nums")
    PYRAMID_LEVEL = Selector("div", "pyramid-level-container")
    NOTE = Selector("span", "pyramid-note-label")
    SECTION_HEADING = Selector("h6")
    ACCORD = Selector("span", "truncate")
    PERFUMER_LINK = Selector("a", attribute="href", pattern="^/noses/")
    SPAN = Selector("span")
    DIV = Selector("div")


def is_usable() -> Column:
    """Return whether the html column contains a valid product page."""
    html = F.col("html")
    return (
        html.isNotNull()
        & html.contains(DESCRIPTION_ID)
        & (F.length(html) >= MIN_PAGE_LENGTH)
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace the html column with the page's text nodes, elements and description."""
    return CommunityElement.parse(pages_df).withColumn(
        "description", Fragment.page().first_text(CommunityElement.DESCRIPTION)
    )


def _first_occurrence_pattern(phrase: str) -> str:
    """Build a case-insensitive regex prefix that matches the first `phrase` atomically, so later ones are not tried."""
    return rf"(?is)\A(?>.*?{phrase})"


def with_basic_fields(parsed_df: DataFrame) -> DataFrame:
    """Add rating, votes, launch year, family and gender. The description takes precedence over other page text."""
    page = Fragment.page()
    description = F.col("description")
    gender_candidates = [
        F.when(text.rlike(f"(?i){pattern}"), gender)
        for text in (description, page.text)
        for gender, pattern in GENDER_PHRASES.items()
    ]
    return parsed_df.withColumns(
        {
            "rating_raw": page.first_text(CommunityElement.RATING),
            "votes_raw": page.first_text(CommunityElement.RATING_COUNT),
            "year_raw": F.coalesce(
                first_match(
                    description, f"{WORD_START}(19[5-9][0-9]|20[0-4][0-9]){WORD_END}"
                ),
                first_match(
                    page.text,
                    f"(?i)(?:launched|created|released) in{OPTIONAL_SPACES}([0-9]{{4}})",
                ),
            ),
            "family": trimmed(
                first_match(
                    description, _first_occurrence_pattern("is a ") + "(.*?) fragrance"
                )
            ),
            "gender_raw": F.coalesce(*gender_candidates),
        }
    )


def _with_card_votes(parsed_df: DataFrame, card: str) -> DataFrame:
    """Add `{card}_votes`, a map from each label found on the vote card to its count."""
    heading, labels = VOTE_CARDS[card]
    page = Fragment.page()

    def has_heading(element: Column) -> Column:
        return F.lower(
            page.inside(element).first_text(CommunityElement.VOTE_HEADING)
        ).contains(heading)

    card_df = parsed_df.withColumn(
        "_card", page.first(CommunityElement.VOTE_CARD.having(has_heading))
    )
    content_df = card_df.withColumn("_content", page.inside(F.col("_card")).elements)
    card_content = Fragment(F.col("_content"), page.nodes)

    def extract_vote(block: Column) -> Column:
        block_content = card_content.inside(block)
        captions = F.transform(
            block_content.texts(
                CommunityElement.SPAN.having(
                    lambda span: span["parent"] == block["pos"]
                )
            ),
            F.lower,
        )
        label = first_where(captions, lambda caption: caption.isin(labels))
        return F.struct(
            label.alias("label"),
            block_content.first_text(CommunityElement.VOTE_COUNT).alias("shown"),
        )

    votes = F.transform(card_content.all(CommunityElement.VOTE_BLOCK), extract_vote)
    reversed_votes = F.reverse(
        F.filter(
            votes, lambda vote: vote["label"].isNotNull() & vote["shown"].isNotNull()
        )
    )
    distinct_labels = F.array_distinct("_votes.label")

    def get_raw_count(label: Column) -> Column:
        return F.element_at(
            "_votes.shown", F.array_position("_votes.label", label).cast("int")
        )

    counts = F.map_from_arrays(
        distinct_labels,
        F.transform(
            F.transform(distinct_labels, get_raw_count), parse_abbreviated_count
        ),
    )
    votes_df = content_df.withColumn(
        "_votes", F.coalesce(reversed_votes, F.array())
    ).withColumn(f"{card}_votes", counts)
    return votes_df.drop("_card", "_content", "_votes")


def with_votes(parsed_df: DataFrame) -> DataFrame:
    """Add label_votes, a map from each sentiment, season and time of day on the page to its count."""
    for card in VOTE_CARDS:
        parsed_df = _with_card_votes(parsed_df, card)
    vote_columns = [f"{card}_votes" for card in VOTE_CARDS]
    return parsed_df.withColumn("label_votes", F.map_concat(*vote_columns)).drop(
        *vote_columns
    )


def _extract_notes_from_description(level: str) -> Column:
    notes_text = first_match(
        "description",
        _first_occurrence_pattern(f"{level} notes? (?:are|is)")
        + r"([^;.\r\n]*+)[;.\r\n]",
    )
    return F.replace(trimmed(notes_text), F.lit(" and "), F.lit(", "))


def with_composition(parsed_df: DataFrame) -> DataFrame:
    """Add the three note levels, accords and perfumers. Notes come from the description if there is no pyramid."""
    page = Fragment.page()

    def extract_level_notes(level: Column) -> Column:
        return join_with_commas(page.inside(level).texts(CommunityElement.NOTE))

    def extract_perfumer(link: Column) -> Column:
        return F.coalesce(
            page.inside(link).first_text(CommunityElement.SPAN), page.text_of(link)
        )

    def is_accords_heading(heading: Column) -> Column:
        return F.lower(page.text_of(heading)).contains("main accords")

    def follows_heading(element: Column) -> Column:
        return (element["parent"] == F.col("_accords.parent")) & (
            element["pos"] > F.col("_accords.pos")
        )

    sections_df = parsed_df.withColumns(
        {
            "_pyramid": F.transform(
                F.slice(page.all(CommunityElement.PYRAMID_LEVEL), 1, 3),
                extract_level_notes,
            ),
            "_accords": page.first(
                CommunityElement.SECTION_HEADING.having(is_accords_heading)
            ),
        }
    ).withColumn("_accords", page.first(CommunityElement.DIV.having(follows_heading)))
    has_pyramid = F.exists("_pyramid", F.isnotnull)
    fields = {
        f"{level}_notes_raw": F.when(has_pyramid, F.get("_pyramid", index)).otherwise(
            _extract_notes_from_description(level)
        )
        for index, level in enumerate(NOTE_LEVELS)
    }
    fields["main_accords_raw"] = join_with_commas(
        page.inside(F.col("_accords")).texts(CommunityElement.ACCORD)
    )
    fields["perfumers"] = join_with_commas(
        F.transform(page.all(CommunityElement.PERFUMER_LINK), extract_perfumer)
    )
    return sections_df.withColumns(fields).drop("_pyramid", "_accords")
