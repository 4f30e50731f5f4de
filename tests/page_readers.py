"""Simple, unoptimised reference extractors that process one page at a time using Python's built-in HTML parser."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from scentlake.schemas import NOTE_LEVELS, SEASONS, SENTIMENTS, TIMES_OF_DAY


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("#page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data.strip()


def tree(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def text(element):
    return " ".join(element.itertext())


def below(roots, selector, predicate=lambda element: True):
    """Return descendants of `roots` matching `predicate` and a 'tag.class.class' selector (the tag is optional)."""
    tag, *classes = selector.split(".")
    descendants = dict.fromkeys(
        element for root in roots for element in list(root.iter())[1:]
    )
    return [
        e
        for e in descendants
        if tag in ("", e.tag)
        and set(classes) <= set(e.get("class", "").split())
        and predicate(e)
    ]


def attribute_equals(name, value):
    return lambda element: element.get(name) == value


def holds(name, substring):
    return lambda element: substring in element.get(name, "")


def first(items):
    return next(iter(items), None)


def first_text(elements):
    return first(map(text, elements))


def first_regex_match(pattern, content):
    return first(re.findall(pattern, content or "", re.IGNORECASE | re.DOTALL))


def listed(texts):
    return ", ".join(filter(None, texts)) or None


def is_usable(html):
    return len(html or "") >= 5000 and "perfume-description-content" in html


def extract_description(page):
    return first_text(
        below([page], "", attribute_equals("id", "perfume-description-content"))
    )


def extract_basic_fields(page):
    description = extract_description(page)
    page_text = text(page)
    gender_patterns = {
        "for women and men|for men and women": "unisex",
        "for women": "female",
        "for men": "male",
    }
    genders = [
        gender
        for content in (description, page_text)
        for pattern, gender in gender_patterns.items()
        if first_regex_match(pattern, content)
    ]
    family = first_regex_match("is a (.*?) fragrance", description)
    launch_year = first_regex_match(
        r"(?:launched|created|released) in\s*([0-9]{4})", page_text
    )
    return {
        "rating_raw": first_text(
            below([page], "", attribute_equals("itemprop", "ratingValue"))
        ),
        "votes_raw": first_text(
            below([page], "", attribute_equals("itemprop", "ratingCount"))
        ),
        "year_raw": first_regex_match(r"\b(?:19[5-9]|20[0-4])[0-9]\b", description)
        or launch_year,
        "family": family and family.strip(),
        "gender_raw": first(genders),
    }


def votes(page):
    """Map each vote label on the page to its (card type, vote count)."""
    counts = {}
    card_specs = {
        "rating": ("rating", SENTIMENTS),
        "wear": ("when to wear", SEASONS + TIMES_OF_DAY),
    }
    cards = [
        (card, first_text(below([card], ".tw-rating-card-label")) or "")
        for card in below([page], ".tw-rating-card")
    ]
    for card_type, (keyword, labels) in card_specs.items():
        matching_cards = [card for card, heading in cards if keyword in heading.lower()]
        for block in below(matching_cards[:1], "div.flex-col.items-center"):
            label = first(
                text(c).lower()
                for c in block
                if c.tag == "span" and text(c).lower() in labels
            )
            count_text = first_text(below([block], "span.tabular-nums"))
            if label and count_text is not None:
                match = re.fullmatch(
                    r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))([kK]?)",
                    count_text.replace(",", ""),
                )
                counts[label] = card_type, match and int(
                    float(match[1]) * (1000 if match[2] else 1)
                )
    return counts


def extract_composition(page):
    levels = below([page], "div.pyramid-level-container")
    notes = [
        listed(map(text, below(levels[index : index + 1], "span.pyramid-note-label")))
        for index in range(3)
    ]
    if not any(notes):
        description_notes = (
            first_regex_match(
                rf"{level} notes? (?:are|is)([^;.\n]*)[;.\n]", extract_description(page)
            )
            for level in NOTE_LEVELS
        )
        notes = [
            names and names.strip().replace(" and ", ", ")
            for names in description_notes
        ]
    heading = first(below([page], "h6", lambda h6: "main accords" in text(h6).lower()))
    siblings = [
        e
        for parent in page.iter()
        if heading in list(parent)
        for e in parent[list(parent).index(heading) :]
    ]
    perfumer_links = below(
        [page], "a", lambda link: link.get("href", "").startswith("/noses/")
    )
    return {
        **{f"{level}_notes_raw": names for level, names in zip(NOTE_LEVELS, notes)},
        "main_accords_raw": listed(
            map(
                text,
                below([e for e in siblings if e.tag == "div"][:1], "span.truncate"),
            )
        ),
        "perfumers": listed(
            first_text([*below([link], "span"), link]) for link in perfumer_links
        ),
    }


def price_mentions(page):
    page_text = text(page)
    pattern = r"[$£€]\s?[0-9][0-9,.]*|[0-9][0-9,.]*\s*(?:USD|GBP|EUR|usd|gbp|eur)"
    for mention_no, match in enumerate(re.finditer(pattern, page_text), start=1):
        context = page_text[max(match.start() - 60, 0) : match.end() + 60]
        yield {"mention_no": mention_no, "mention": match[0], "context": context}


def shop_links(page):
    for link_no, link in enumerate(
        below([page], "a", lambda link: "href" in link.attrib), start=1
    ):
        if first_regex_match(
            "buy|shop|price|offer", f"{link.get('href')} {text(link)}"
        ):
            yield {
                "link_no": link_no,
                "href": link.get("href"),
                "link_text": text(link),
            }


def _enumerate_cards(page):
    return enumerate(
        [card]
        for card in below(
            [page], "", attribute_equals("data-component-type", "s-search-result")
        )
    )


def card_texts(page):
    for position, card in _enumerate_cards(page):
        rating_text = first_text(
            below(below(card, "i.a-icon-star-small"), "span.a-icon-alt")
            or below(card, "span.a-icon-alt")
            or below(below(card, "i", holds("class", "a-star")), "span")
        )
        review_counts = [
            first_text(
                below(
                    below(card, "a", holds("href", "#customerReviews")),
                    "span.a-size-base",
                )
            ),
            first_text(below(card, "span.a-size-base.s-underline-text")),
            first_text(below(below(card, "a.a-link-normal"), "span.a-size-base")),
        ]
        badges = below(card, "span.s-background-color-platinum") + below(
            card, "span", holds("class", "size-badge")
        )
        yield {
            "card_pos": position,
            "title": first_text(below(card, "h2")),
            "badge_texts": [
                text(span) for span in below(card, "span") if span in badges
            ],
            "card_text": first_text(card),
            "rating_text": (
                rating_text if first_regex_match("out of", rating_text) else None
            ),
            "review_text": first(
                count for count in review_counts if re.fullmatch("[0-9,]+", count or "")
            ),
        }


def card_prices(page):
    for position, card in _enumerate_cards(page):
        featured_offers, secondary_offers = (
            below(card, "div", attribute_equals("data-cy", f"{name}-recipe"))
            for name in ("price", "secondary-offer")
        )
        sources = {
            "featured": below(
                below(featured_offers, "span.a-price"), "span.a-offscreen"
            )[:1],
            "plain": (
                []
                if secondary_offers
                else below(below(card, "span.a-price"), "span.a-offscreen")[:1]
            ),
            "secondary": below(secondary_offers[:1], "span.a-color-base"),
            "any": below(card, "span.a-offscreen"),
        }
        candidates = [
            (name, text(e).replace("\xa0", " ").replace("Â", "").strip())
            for name in sources
            for e in sources[name]
        ]
        prices = [
            (name, price)
            for name, price in candidates
            if re.fullmatch(r"(AED|US\$|\$|£|€)\s*[0-9][0-9,.]*", price)
        ]
        source, price = first(prices) or (None, None)
        normalised_price = (
            price and price[0] not in "£€" and "".join(price.removeprefix("US").split())
        )
        yield {
            "card_pos": position,
            "source": source,
            "price_raw": normalised_price or price,
        }
