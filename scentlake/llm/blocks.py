"""Segment an HTML page into text blocks, with features derived from the enclosing markup.

The parser runs in linear time and, like a browser, tolerates unclosed tags, unmatched tags and tags inside scripts.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

# HTML tags, grouped by parsing and rendering behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
).union(HEADING_TAGS, _CONTAINER_TAGS)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifiers such as has-sidebar or tag-social describe a property of an element, not its role.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item.

    `container` identifies the enclosing container element. `furniture` identifies the innermost enclosing boilerplate
    element, such as a menu or advert, if there is one.
    """

    text: str
    link_density: float
    tag: str
    container: int
    in_article: bool
    furniture: int | None


class _Element(NamedTuple):
    """An open element and the context that its text inherits from it and its ancestors."""

    name: str = ""
    block_tag: str = ""
    container: int = -1
    in_article: bool = False
    furniture: int | None = None
    in_link: bool = False
    hidden: bool = False


def _tokenise_html(page: str) -> Iterator[str | re.Match]:
    """Yield text fragments and tags, skipping comments, declarations, scripts and styles."""
    position = 0
    while tag := _MARKUP.search(page, position):
        yield page[position : tag.start()]
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name in _RAW_TEXT_TAGS and not tag["closing"]:
            closing_tag = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = closing_tag.start() if closing_tag else len(page)
        elif name:
            yield tag
    yield page[position:]


def _extract_element_keywords(
    parent: _Element, name: str, attributes: dict[str, str]
) -> set[str]:
    """Extract the attribute keywords that indicate an element's role in the page.

    Ignores ids in headings, which only repeat the heading text, and classes in code, which are for syntax highlighting.
    """
    is_inline = name not in _BLOCK_TAGS
    if (
        name in ("html", "body")
        or is_inline
        and (parent.block_tag == "pre" or parent.name == "code")
    ):
        return set()
    in_heading = (parent.block_tag if is_inline else name) in HEADING_TAGS
    keys = (
        ("class", "role", "itemprop")
        if in_heading
        else ("class", "id", "role", "itemprop")
    )
    tokens = [
        token
        for key in keys
        for token in attributes.get(key, "").split()
        if not token.startswith(_MODIFIER_PREFIXES)
    ]
    return {word.lower() for word in _NAME_WORD.findall(" ".join(tokens))}


def _create_element(
    parent: _Element, name: str, attribute_text: str, position: int
) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    keywords = _extract_element_keywords(parent, name, attributes)
    is_article = (
        name in _ARTICLE_TAGS
        or attributes.get("role") == "main"
        or not keywords.isdisjoint(_ARTICLE_WORDS)
    )
    is_header = name == "header" or "header" in keywords
    is_boilerplate = name in _BOILERPLATE_TAGS or not keywords.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_boilerplate |= is_header and not (parent.in_article or is_article)
    is_hidden = (
        name in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    if name not in _BLOCK_TAGS:
        in_link = parent.in_link or name == "a" and "href" in attributes
        return parent._replace(
            name=name,
            in_link=in_link,
            hidden=parent.hidden or is_hidden or is_boilerplate,
        )
    return _Element(
        name=name,
        block_tag=name,
        container=position if name in _CONTAINER_TAGS else parent.container,
        in_article=parent.in_article or is_article,
        furniture=(
            None if name == "main" else position if is_boilerplate else parent.furniture
        ),
        in_link=parent.in_link,
        hidden=parent.hidden or is_hidden,
    )


class _ElementStack:
    """Stack of open elements at the current parse position, innermost last."""

    def __init__(self):
        self.stack, self.counts = [_Element()], Counter()

    @property
    def innermost(self) -> _Element:
        return self.stack[-1]

    def open(self, name: str, attribute_text: str, position: int) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
        if (
            name == "a"
            or name in _IMPLICITLY_CLOSED_TAGS
            and name == self.innermost.block_tag
        ):
            self.close(name)
        if name not in _VOID_TAGS and not (
            name in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            self.stack.append(
                _create_element(self.innermost, name, attribute_text, position)
            )
            self.counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, along with its descendants."""
        remaining = self.counts[name] - 1
        while self.counts[name] > remaining >= 0:
            self.counts[self.stack.pop().name] -= 1


def _build_block(fragments: list[tuple[str, _Element]]) -> Block | None:
    text = " ".join("".join(fragment for fragment, _ in fragments).split())
    if not text:
        return None
    link_chars = sum(
        len(word)
        for fragment, element in fragments
        if element.in_link
        for word in fragment.split()
    )
    link_density = link_chars / (len(text) - text.count(" "))
    parent = fragments[0][1]
    return Block(
        text,
        link_density,
        parent.block_tag,
        parent.container,
        parent.in_article,
        parent.furniture,
    )


def extract_blocks(page: str) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed.

    A single <br> is treated as whitespace; two in a row end the block.
    """
    open_elements, blocks, fragments, after_break = _ElementStack(), [], [], False
    for token in _tokenise_html(page):
        if isinstance(token, str):
            if token and not open_elements.innermost.hidden:
                fragments.append(
                    (
                        html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", token)),
                        open_elements.innermost,
                    )
                )
                after_break &= token.isspace()
            continue
        name = token["name"].lower()
        if fragments and (name in _BLOCK_TAGS or name == "br" and after_break):
            blocks.append(_build_block(fragments))
            fragments = []
        if name == "br":
            fragments.append((" ", open_elements.innermost))
            after_break = True
        elif token["closing"]:
            open_elements.close(name)
        else:
            open_elements.open(name, token["attributes"], token.start())
    return [block for block in [*blocks, _build_block(fragments)] if block]
