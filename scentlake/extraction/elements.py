"""Select elements from parsed pages with array expressions. Each page stays in one row, which avoids a shuffle."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.extraction.markup import parse_html
from scentlake.functions.text import empty_as_null

Test = Callable[[Column], Column]


class PageElement(Enum):
    """Base enum for a site's selectors. Each member wraps a `Selector` and can be called as an element predicate."""

    @classmethod
    def parse(cls, pages_df: DataFrame) -> DataFrame:
        """Replace the html column with text nodes and the elements matching this enum's selectors."""
        return parse_html(pages_df, [member.value for member in cls])

    def __call__(self, element: Column) -> Column:
        return element["kinds"].bitwiseAND(1 << list(type(self)).index(self)) != 0

    def having(self, predicate: Test) -> Test:
        """Return a predicate for elements that match both this selector and `predicate`."""
        return lambda element: self(element) & predicate(element)


def first_where(items: Column, predicate: Test) -> Column:
    return F.get(F.filter(items, predicate), 0)


def _is_ancestor(ancestor: Column, element: Column) -> Column:
    return (element["pos"] > ancestor["pos"]) & (element["pos"] <= ancestor["last"])


@dataclass(frozen=True)
class Fragment:
    """A contiguous slice of a page's elements, with a slice of text nodes that covers them and starts at `offset`."""

    elements: Column
    nodes: Column
    offset: Column | int = 0

    @classmethod
    def page(cls) -> "Fragment":
        """Return a fragment covering the whole parsed page."""
        return cls(F.col("elements"), F.col("nodes"))

    @property
    def text(self) -> Column:
        """All text nodes, joined by single spaces."""
        return F.array_join(self.nodes, " ")

    def all(self, *path: Test) -> Column:
        """Return elements matching the last predicate, nested in matches of the earlier ones (CSS descendant selector)."""
        *ancestor_path, predicate = path
        if not ancestor_path:
            return F.filter(self.elements, lambda element: predicate(element))
        ancestors = self.all(*ancestor_path)
        return F.filter(
            self.elements,
            lambda element: predicate(element)
            & F.exists(ancestors, lambda a: _is_ancestor(a, element)),
        )

    def first(self, *path: Test) -> Column:
        return F.get(self.all(*path), 0)

    def inside(self, element: Column) -> "Fragment":
        """Return the descendants of an element in this fragment. If `element` is null, all selections return null."""
        start = element["pos"] - F.get(self.elements, 0)["pos"] + 2
        return Fragment(
            F.slice(self.elements, start, element["last"] - element["pos"]),
            self.nodes,
            self.offset,
        )

    def nodes_of(self, element: Column) -> Column:
        start = element["text_start"]
        return F.slice(self.nodes, start - self.offset + 1, element["text_end"] - start)

    def text_of(self, element: Column) -> Column:
        return F.array_join(self.nodes_of(element), " ")

    def texts(self, *path: Test) -> Column:
        return F.transform(self.all(*path), self.text_of)

    def first_text(self, *path: Test) -> Column:
        """Return the text of the first element matching `path`, or null if there is no match."""
        return F.get(F.transform(F.slice(self.all(*path), 1, 1), self.text_of), 0)


def join_with_commas(texts: Column) -> Column:
    """Join the non-empty strings with commas, or return null if there are none."""
    return empty_as_null(F.array_join(F.array_remove(texts, ""), ", "))
