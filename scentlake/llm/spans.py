"""Utilities for text spans, represented as half-open [start, end) intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_spans(start: Column, end: Column) -> Column:
    """Aggregate a group's spans into a sorted array, merging overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever `starts[i + 1] > ends[i]`.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda bound, i: F.coalesce(bound > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda bound, i: F.coalesce(bound < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda lower, upper: F.struct(lower.alias("start"), upper.alias("end")),
        )

    spans = F.collect_set(F.struct(start.alias("start"), end.alias("end")))
    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.transform(F.array(bounds), merge_sorted_bounds)[0]
