"""Extract the main text of web pages with two passes of block rules (based on Pomikálek, PhD thesis, 2011).

The first pass classifies unambiguous blocks: prose is long and has a high stop-word density, menus are mostly links,
and some markup indicates boilerplate. The second pass classifies the remaining blocks from their nearest classified
neighbours, since both content and boilerplate tend to occur in contiguous runs.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from string import punctuation

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from scentlake.llm.blocks import HEADING_TAGS, Block, extract_blocks
from scentlake.llm.texts import make_text_udf
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

STOP_WORD_LANGUAGES = (
    "english",
    "french",
    "german",
    "spanish",
    "italian",
    "portuguese",
    "dutch",
)

# First-pass labels. A LIKELY block looks like prose but is too short to classify with confidence.
CONTENT = "content"
BOILERPLATE = "boilerplate"
LIKELY = "likely"
UNCLEAR = "unclear"

# Text patterns for copyright notices and comment section headings on pages without semantic markup.
_COPYRIGHT = re.compile(r"©|(copyright|\(c\)) ?(©|\(c\)|\d{4})", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|commentaires|kommentare|comentarios)( \(\d+\))?:?"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths and link density are measured in characters, stop-word density in words."""

    stop_words: frozenset[str]
    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.15
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.75

    @classmethod
    def for_languages(
        cls, languages: Iterable[str] = STOP_WORD_LANGUAGES
    ) -> "BlockRules":
        """Create the default rules using Spark's stop words for the given languages."""
        return cls(
            frozenset(
                word
                for name in languages
                for word in StopWordsRemover.loadDefaultStopWords(name)
            )
        )

    def _stop_density(self, text: str) -> float:
        words = text.lower().split()
        return sum(word.strip(punctuation) in self.stop_words for word in words) / len(
            words
        )

    def classify(self, block: Block) -> str:
        """Classify a block independently of its neighbours."""
        link_limit = (
            self.max_link_density_in_article
            if block.in_article
            else self.max_link_density
        )
        if block.link_density > link_limit and block.tag != "h1":
            return BOILERPLATE
        if not block.in_article and _COPYRIGHT.match(block.text):
            return BOILERPLATE
        if (
            len(block.text) < self.short_length
            or self._stop_density(block.text) < self.min_stop_density
        ):
            return UNCLEAR
        return CONTENT if len(block.text) >= self.long_length else LIKELY


def _has_main_article_markup(candidates: list[Block]) -> bool:
    """Return whether the article markup has the headline or over a third of the text, and so is not just a teaser."""
    article_blocks = [block for block in candidates if block.in_article]
    article_length, total_length = (
        sum(len(block.text) for block in blocks)
        for blocks in (article_blocks, candidates)
    )
    return (
        any(block.tag == "h1" for block in article_blocks)
        or 3 * article_length > total_length
    )


def _find_page_wrappers(blocks: list[Block], labels: list[str]) -> set[int | None]:
    """Find elements marked as boilerplate that actually wrap the page's headline and body, as some forms do."""
    candidates = [
        (block, label) for block, label in zip(blocks, labels) if label != BOILERPLATE
    ]
    if any(
        block.furniture is None and (block.in_article or label != UNCLEAR)
        for block, label in candidates
    ):
        return set()
    with_headline = {block.furniture for block, _ in candidates if block.tag == "h1"}
    body = (
        block
        for block, label in candidates
        if label == CONTENT or block.in_article and block.tag not in HEADING_TAGS
    )
    return with_headline & {block.furniture for block in body}


def _flag_comment_blocks(blocks: list[Block]) -> Iterator[bool]:
    """Yield whether each block is in a comment section, identified by its heading, outside the article markup."""
    heading_tag = None
    for block in blocks:
        if block.in_article:
            heading_tag = None
        elif block.tag in HEADING_TAGS and (
            heading_tag is None or block.tag <= heading_tag
        ):
            heading_tag = (
                block.tag
                if block.tag != "h1" and _COMMENTS_HEADING.fullmatch(block.text)
                else None
            )
        yield heading_tag is not None


def _classify_blocks(blocks: list[Block], rules: BlockRules) -> list[str]:
    labels = [rules.classify(block) for block in blocks]
    allowed = {None} | _find_page_wrappers(blocks, labels)
    labels = [
        label if block.furniture in allowed else BOILERPLATE
        for block, label in zip(blocks, labels)
    ]
    remaining_indices = [i for i, label in enumerate(labels) if label != BOILERPLATE]
    for i in compress(
        remaining_indices, _flag_comment_blocks([blocks[i] for i in remaining_indices])
    ):
        labels[i] = BOILERPLATE
    if _has_main_article_markup(
        [block for block, label in zip(blocks, labels) if label != BOILERPLATE]
    ):
        labels = [
            label if block.in_article else BOILERPLATE
            for block, label in zip(blocks, labels)
        ]
    candidate_indices = [i for i, label in enumerate(labels) if label != BOILERPLATE]
    if candidate_indices and CONTENT not in labels:
        # A page with only short blocks still has main text, so seed the second pass with the best candidate.
        labels[
            max(
                candidate_indices,
                key=lambda i: (labels[i] == LIKELY, len(blocks[i].text)),
            )
        ] = CONTENT
    return labels


def _inherits_content(
    block: Block, label: str, before: Block | None, after: Block | None
) -> bool:
    """Return whether an ambiguous block is content, given its nearest classified neighbours (None if not content)."""
    if before and after:
        return True
    neighbour = before or after
    if neighbour is None:
        return False
    return (
        block.container == neighbour.container
        or label == LIKELY
        or block.tag in HEADING_TAGS
        and after is not None
    )


def _select_content_blocks(blocks: list[Block], labels: list[str]) -> list[Block]:
    """Return the content blocks. Article boundaries count as content, so inline adverts do not truncate the article."""
    content = [
        block if label == CONTENT else None for block, label in zip(blocks, labels)
    ]
    has_article = any(block and block.in_article for block in content)
    selected = []
    for is_ambiguous, run in groupby(
        range(len(blocks)), key=lambda i: labels[i] in (LIKELY, UNCLEAR)
    ):
        indices = list(run)
        before = content[indices[0] - 1] if indices[0] > 0 else None
        after = content[indices[-1] + 1] if indices[-1] + 1 < len(blocks) else None
        for i in indices:
            block, label = blocks[i], labels[i]
            inherits_content = (
                has_article
                and block.in_article
                or _inherits_content(block, label, before, after)
            )
            if label == CONTENT or is_ambiguous and inherits_content:
                selected.append(block)
    return selected


def main_text(page: Column, rules: BlockRules | None = None) -> Column:
    """Extract an HTML page's content blocks in page order, one per line. Empty if the page is null or has none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed. The
    whole page is parsed, however long or malformed. Pages are processed independently, so there is no shuffle.
    """
    rules = rules or BlockRules.for_languages()

    def extract(html: str | None) -> str:
        blocks = extract_blocks(html or "")
        return "\n".join(
            block.text
            for block in _select_content_blocks(blocks, _classify_blocks(blocks, rules))
        )

    extract_udf = make_text_udf(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()), "string"
    )
    return extract_udf(F.make_valid_utf8(page))
