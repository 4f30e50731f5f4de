"""Flatten HTML into arrays of text nodes and elements. This is the only extraction step that runs in Python.

Matching start and end tags requires a stack, which column expressions do not provide. Everything else,
from tree traversal to field extraction, uses native Spark expressions on the result.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scentlake.operators.workers import register_module_by_value
from scentlake.session import default_settings
from scentlake.sources.scratch import materialised

register_module_by_value(__name__)

# Elements are numbered in document order, so an element's descendants have positions in (`pos`, `last`].
# `parent` is the parent's pos, or a negative id unique to the parent if it is not in the array.
# An element's text nodes range from `text_start` (inclusive) to `text_end` (exclusive).
# Bit n of `kinds` is set if the element matches the nth selector.
_POSITION_FIELDS = ["pos", "last", "parent", "text_start", "text_end"]
_PARSED_SCHEMA = f"nodes array<string>, elements array<struct<{' int, '.join(_POSITION_FIELDS)} int, kinds bigint, href string>>"
_ELEMENT_METADATA_TYPE = pa.struct({"kinds": pa.int64(), "href": pa.string()})

# Approximate amount of HTML to parse at a time, since parsed pages are many times larger as Python objects.
PORTION_BYTES = 1 << 20
# Larger Arrow batches would just be buffered in Python worker memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_RAW_TEXT = r"{0}(?=[\s/>]){1}(?:[^<]++|<(?!/{0}\s*>))*+(?:[^>]*+>)?"
# Only regular tags are captured. Comments, scripts, styles, declarations and a truncated final tag are skipped.
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|{_RAW_TEXT.format('script', _TAG_REST)}|{_RAW_TEXT.format('style', _TAG_REST)}"
    rf"|(/?[a-z]{_TAG_REST})>|/?[a-z]{_TAG_REST}|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Selector(NamedTuple):
    """Match elements by tag name, space-separated classes (all required) and a regex on an attribute value."""

    tag: str | None = None
    classes: str = ""
    attribute: str | None = None
    pattern: str = ""

    def fits(self, tag: str, attributes: dict[str, str]) -> bool:
        if self.tag not in (None, tag) or not set(self.classes.split()) <= set(
            attributes.get("class", "").split()
        ):
            return False
        value = attributes.get(self.attribute)
        return self.attribute is None or (
            value is not None and re.search(self.pattern, value) is not None
        )


def _parse_tag(
    selectors: Sequence[Selector], traits: list[tuple], source: str
) -> tuple[str, bool, bool, int | None]:
    """Return a tag's name, whether it opens an element, whether it closes one, and its index in `traits`.

    If the tag matches a selector, its (kinds, href) metadata is appended to `traits`. Otherwise the index is None.
    """
    name_match = _TAG_NAME.match(source)
    name = name_match[1].lower()
    attr_text = source[name_match.end() :]
    if source[0] == "/":
        return name, False, True, None
    is_opening = name not in _VOID_TAGS and not (
        attr_text.endswith("/") and _ATTRIBUTE.sub("_", attr_text).endswith("/")
    )
    attributes = {
        key.lower(): unescape("".join(value))
        for key, *value in _ATTRIBUTE.findall(attr_text)
    }
    selector_mask = sum(
        1 << bit
        for bit, selector in enumerate(selectors)
        if selector.fits(name, attributes)
    )
    if selector_mask:
        traits.append((selector_mask, attributes.get("href")))
    return name, is_opening, False, len(traits) - 1 if selector_mask else None


def _flatten_html(
    html: str, parse_tag: Callable[[str], tuple]
) -> tuple[list[str], list[list[int]]]:
    """Return the text nodes, and the position fields and metadata index of each selected element.

    An end tag closes the innermost open element with the same name.
    """
    tokens = _MARKUP.split(html)
    # The page is the root element. Append a sentinel end tag for it to close any elements left open.
    tags = [
        *(source and parse_tag(source) for source in tokens[1::2]),
        ("", False, True, None),
    ]
    nodes = []
    elements = []
    stack = [("", -1)]
    open_counts = defaultdict(int, {"": 1})
    for tag_number, (text, tag) in enumerate(zip(tokens[::2], tags), start=2):
        if text and (text := unescape(text).strip()):
            nodes.append(text)
        if tag is None:
            continue
        name, is_opening, is_closing, metadata_index = tag
        pos = -tag_number
        if metadata_index is not None:
            pos = len(elements)
            elements.append(
                [pos, pos, stack[-1][1], len(nodes), len(nodes), metadata_index]
            )
        if is_opening:
            stack.append((name, pos))
            open_counts[name] += 1
        while is_closing and open_counts[name]:
            closed_name, pos = stack.pop()
            open_counts[closed_name] -= 1
            is_closing = closed_name != name
            if pos >= 0:
                elements[pos][1], elements[pos][4] = len(elements) - 1, len(nodes)
    return nodes, elements


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, ending each slice once its HTML size reaches `PORTION_BYTES`."""
    for batch in batches:
        start = size_bytes = 0
        for end, html in enumerate(batch["html"], start=1):
            size_bytes += html.as_buffer().size if html.is_valid else 0
            if size_bytes >= PORTION_BYTES or end == len(batch):
                yield batch.slice(start, end - start)
                start, size_bytes = end, 0


def _parse_batches(
    selectors: Sequence[Selector], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        metadata, page_nodes, element_arrays = (
            [],
            [],
            [np.empty((0, len(_POSITION_FIELDS) + 1), np.int32)],
        )
        parse_tag = cache(partial(_parse_tag, selectors, metadata))
        for html in batch["html"]:
            nodes, elements = _flatten_html(html.as_py() or "", parse_tag)
            page_nodes.append(nodes)
            element_arrays.append(
                np.array(elements, np.int32).reshape(-1, len(_POSITION_FIELDS) + 1)
            )
        *positions, metadata_indices = np.ascontiguousarray(
            np.concatenate(element_arrays).T
        )
        fields = [
            *positions,
            *pa.array(metadata, _ELEMENT_METADATA_TYPE)
            .take(metadata_indices)
            .flatten(),
        ]
        elements = pa.StructArray.from_arrays(
            fields, [*_POSITION_FIELDS, *_ELEMENT_METADATA_TYPE.names]
        )
        page_elements = pa.ListArray.from_arrays(
            np.cumsum([len(array) for array in element_arrays], dtype=np.int32),
            elements,
        )
        parsed_batch = batch.append_column(
            "nodes", pa.array(page_nodes, pa.list_(pa.string()))
        )
        yield parsed_batch.append_column("elements", page_elements).drop_columns("html")


def parse_html(pages_df: DataFrame, selectors: Sequence[Selector] = ()) -> DataFrame:
    """Replace the html column with nodes and the elements matching any selector. Null HTML is treated as an empty page.

    nodes contains the page's non-empty text nodes, trimmed and with HTML entities decoded.
    """
    schema = StructType(
        [*pages_df.drop("html").schema, *StructType.fromDDL(_PARSED_SCHEMA)]
    )
    return pages_df.mapInArrow(
        lambda batches: _parse_batches(selectors, batches), schema
    )


def materialise_extracted(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame derived from `parse_html` using small Arrow batches, and read it back."""
    with default_settings(df.sparkSession, SMALL_BATCH_CONF):
        return materialised(df)
