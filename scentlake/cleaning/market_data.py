"""Input tables for a data directory, and the cleaned views used by most jobs."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scentlake.cleaning import snapshots
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.group_layout import GroupPartitioner
from scentlake.operators.sizing import fits_broadcast
from scentlake.sources.inputs import read_for_parsing, read_input
from scentlake.sources.scratch import materialised


class MarketData:
    """Provides lazily evaluated DataFrames, so a job reads and parses only the columns it uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def parsed_once(self) -> Self:
        """Eagerly clean and materialise both sources, for jobs that scan them multiple times."""
        self.community, self.listings = run_concurrently(
            self.spark,
            lambda: materialised(self.community),
            lambda: materialised(self.listings),
        )
        return self

    @cached_property
    def raw_listings(self) -> DataFrame:
        return read_for_parsing(self.spark, self.data_dir, "raw_listings")

    @cached_property
    def raw_community(self) -> DataFrame:
        return read_for_parsing(self.spark, self.data_dir, "raw_community")

    @cached_property
    def rates(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "fx_rates")

    @cached_property
    def origins(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "brand_origins")

    @cached_property
    def listings(self) -> DataFrame:
        return snapshots.cleaned_listings(self.raw_listings, self.rates)

    @cached_property
    def community(self) -> DataFrame:
        return snapshots.cleaned_community(self.raw_community)

    @cached_property
    def product_layout(self) -> GroupPartitioner | None:
        """The partitioner for a merge that needs a shuffle, chosen from the raw rows to avoid parsing them."""
        if fits_broadcast(self.raw_community):
            return None
        return snapshots.product_layout(self.raw_listings, self.raw_community)

    @cached_property
    def merged(self) -> DataFrame:
        return snapshots.merged_snapshots(
            self.listings, self.community, layout=self.product_layout
        )
