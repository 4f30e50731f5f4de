"""Sentiment indices and buckets derived from community vote counts."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scentlake.functions.market import UNKNOWN
from scentlake.schemas import SEASONS, SENTIMENTS, VOTE_COLUMNS

BUCKETS = CROWD_PLEASER, NEUTRAL, POLARISING = "crowd_pleaser", "neutral", "polarising"

# Bucket thresholds for the polarisation score and the crowd pleaser index.
PLEASER_POLARISATION = 0.5
NEUTRAL_POLARISATION = 0.2
PLEASER_INDEX, POLARISING_INDEX = 0.7, 0.4


def _votes(label: str) -> Column:
    """Return the vote count for `label` as a double, so summing very large counts cannot overflow."""
    return F.col(VOTE_COLUMNS[label]).cast("double")


def _share_of_sentiment(votes: Column) -> Column:
    return F.try_divide(votes, reduce(operator.add, map(_votes, SENTIMENTS)))


def polarisation() -> Column:
    """Return love minus hate as a share of all sentiment votes; null if any of the five counts is null."""
    return _share_of_sentiment(_votes("love") - _votes("hate"))


def crowd_pleaser_index() -> Column:
    """Return love plus like as a share of all sentiment votes; null if any of the five counts is null."""
    return _share_of_sentiment(_votes("love") + _votes("like"))


def dominant_season() -> Column:
    """Return the season with the most votes, choosing the earliest in the year on a tie."""
    votes = [F.coalesce(_votes(season), F.lit(0.0)) for season in SEASONS]
    argmax = F.array_position(F.array(*votes), F.greatest(*votes)).cast("int")
    return F.when(reduce(operator.add, votes) == 0, UNKNOWN).otherwise(
        F.element_at(F.lit(SEASONS), argmax)
    )


def bucket_by_polarisation(score: Column) -> Column:
    """Map a polarisation score to its sentiment bucket."""
    return (
        F.when(score >= PLEASER_POLARISATION, CROWD_PLEASER)
        .when(score >= NEUTRAL_POLARISATION, NEUTRAL)
        .otherwise(POLARISING)
    )


def bucket_by_index(index: Column) -> Column:
    """Map a crowd pleaser index to its sentiment bucket, treating null as neutral."""
    return (
        F.when(index >= PLEASER_INDEX, CROWD_PLEASER)
        .when(index <= POLARISING_INDEX, POLARISING)
        .otherwise(NEUTRAL)
    )


def bucket_order(bucket: Column) -> Column:
    """Return a sort key that orders buckets from crowd pleaser to polarising."""
    return F.array_position(F.lit(list(BUCKETS)), bucket)
