"""Load, read and truncate the four star schema tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.day_layout import TASK_COLUMN, DayPartitioner
from scentlake.operators.sizing import broadcast_if_small, fits_lookup
from scentlake.schemas import COMMUNITY_KEY, PRODUCT_KEY, to_ddl
from scentlake.sources.derived_days import IncrementalRefresh
from scentlake.sources.scratch import scratch_scope
from scentlake.sources.store import Store, Table, count_rows
from scentlake.warehouse import dimensions, facts

log = logging.getLogger(__name__)

_DAILY_KEY_SCHEMA = {"product_id": "bigint", "scrape_date": "date"}
_FACT_KEY_SCHEMAS = {
    "community_facts": _DAILY_KEY_SCHEMA,
    "price_facts": {**_DAILY_KEY_SCHEMA, "country": "string"},
}

# In load order: each table references only the tables before it.
WAREHOUSE_SCHEMAS = {
    "brands": {"brand": "string", "brand_id": "bigint", "category": "string"},
    "products": {
        "name": "string",
        "brand": "string",
        "product_id": "bigint",
        "brand_id": "bigint",
        "gender": "string",
        "year": "int",
        "page_url": "string",
    },
    "community_facts": {
        **_FACT_KEY_SCHEMAS["community_facts"],
        **facts.COMMUNITY_MEASURES,
    },
    "price_facts": {**_FACT_KEY_SCHEMAS["price_facts"], **facts.PRICE_MEASURES},
}


class Warehouse:
    """A star schema with insert-only brand and product dimensions and upserted facts. Loads are idempotent."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.tables: dict[str, Table] = {
            name: store.table(
                f"warehouse/{name}",
                "scrape_date" if name in _FACT_KEY_SCHEMAS else None,
            )
            for name in WAREHOUSE_SCHEMAS
        }

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def migrate(self) -> "Warehouse":
        """Create any missing tables and columns."""
        for name, table in self.tables.items():
            table.ensure_columns(StructType.fromDDL(to_ddl(WAREHOUSE_SCHEMAS[name])))
        return self

    def load_brands(self, community: DataFrame) -> None:
        """Insert new brands from cleaned community snapshots."""
        self.tables["brands"].append(
            dimensions.get_new_brands(community, self.read("brands"))
        )

    def load_dimensions(self, community: DataFrame) -> None:
        """Insert new brands, then new products, from cleaned community snapshots."""
        self.load_brands(community)
        self._load_products(community)

    def _load_products(self, community: DataFrame) -> None:
        self.tables["products"].append(
            dimensions.get_new_products(
                community, self.read("brands"), self.read("products")
            )
        )

    def load_community_facts(self, community: DataFrame) -> int:
        """Upsert cleaned community snapshots and return the number with no matching product."""
        return self._upsert_facts(
            "community_facts", community, facts.daily_community(community)
        )

    def load_price_facts(self, listings: DataFrame) -> int:
        """Upsert cleaned listings and return the number with no matching product."""
        return self._upsert_facts(
            "price_facts", listings, facts.daily_listings(listings)
        )

    def load(self, community: DataFrame, listings: DataFrame | None) -> dict[str, int]:
        """Load all tables in dependency order and return each fact table's count of rows with no matching product."""
        self.migrate().load_dimensions(community)
        load_tasks = {"community_facts": partial(self.load_community_facts, community)}
        if listings is not None:
            load_tasks["price_facts"] = partial(self.load_price_facts, listings)
        return dict(zip(load_tasks, run_concurrently(self.spark, *load_tasks.values())))

    def follow(self, community: Table, listings: Table | None) -> list[str]:
        """Incrementally refresh all tables from the cleaned, day-partitioned histories and return the reloaded days.

        Fact partitions are overwritten in full, so upstream deletes propagate. A day is reloaded if it was cleaned again
        or references a brand or product inserted since its last load, which backfills facts for late-arriving dimensions.
        """
        self.migrate()
        community_refresh = IncrementalRefresh(
            self.tables["community_facts"], community.versions()
        )
        self.load_brands(community.read_partitions(community_refresh.stale))
        community_refresh.depend_on(self.tables["brands"], community.read(), ["brand"])
        community_df = community.read_partitions(community_refresh.stale)
        self._load_products(community_df)
        reload_tasks = [
            partial(
                self._replace_facts,
                "community_facts",
                community_refresh,
                community_df,
                facts.daily_community,
            )
        ]
        if listings is not None:
            price_refresh = IncrementalRefresh(
                self.tables["price_facts"], listings.versions()
            )
            price_refresh.depend_on(
                self.tables["products"], listings.read(), PRODUCT_KEY
            )
            listings_df = listings.read_partitions(price_refresh.stale)
            reload_tasks.append(
                partial(
                    self._replace_facts,
                    "price_facts",
                    price_refresh,
                    listings_df,
                    facts.daily_listings,
                )
            )
        return sorted(
            {
                day
                for days in run_concurrently(self.spark, *reload_tasks)
                for day in days
            }
        )

    def truncate(self) -> None:
        """Truncate the four tables in reverse dependency order to preserve referential integrity."""
        for table in reversed(self.migrate().tables.values()):
            table.truncate()

    def sizes(self) -> dict[str, int]:
        return count_rows({name: table.read() for name, table in self.tables.items()})

    def with_product_names(self, df: DataFrame) -> DataFrame:
        """Prepend name and brand columns by joining on product_id. Rows with no matching product are dropped."""
        brands = self.read("brands").select("brand_id", "brand")
        product_names = (
            self.read("products")
            .select("product_id", "name", "brand_id")
            .join(brands, "brand_id")
        )
        return product_names.select(*PRODUCT_KEY, "product_id").join(df, "product_id")

    def _product_ids(self) -> DataFrame:
        return self.read("products").select(*PRODUCT_KEY, "product_id")

    def _upsert_facts(
        self, name: str, cleaned: DataFrame, daily_facts: DataFrame
    ) -> int:
        upsert = partial(self.tables[name].upsert, keys=list(_FACT_KEY_SCHEMAS[name]))
        return self._write_facts(
            name, cleaned, daily_facts.join(self._product_ids(), PRODUCT_KEY), upsert
        )

    def _replace_facts(
        self,
        name: str,
        fact_refresh: IncrementalRefresh,
        cleaned: DataFrame,
        to_daily: Callable,
    ) -> list[str]:
        """Overwrite the stale fact partitions and return their days.

        Deduplication and the write share one shuffle, unless a skewed product requires deduplicating first.
        If the product ids can be broadcast, that shuffle includes only rows with duplicate fact keys.
        """
        partitioner = DayPartitioner.of(COMMUNITY_KEY, cleaned)
        products = self._product_ids()
        with scratch_scope():
            if partitioner is None:
                resolved = to_daily(cleaned).join(
                    broadcast_if_small(products), PRODUCT_KEY
                )
            elif fits_lookup(products):
                daily_facts = to_daily(
                    cleaned, last=partial(facts.last_in_place, partitioner)
                )
                resolved = daily_facts.join(F.broadcast(products), PRODUCT_KEY)
            else:
                resolved = to_daily(
                    partitioner.deal(cleaned.join(products, PRODUCT_KEY)),
                    ["product_id", TASK_COLUMN],
                )
            self._write_facts(
                name,
                cleaned,
                resolved,
                partial(fact_refresh.refresh, rebalance=partitioner is None),
            )
        return fact_refresh.stale

    def _write_facts(
        self,
        name: str,
        cleaned: DataFrame,
        fact_rows: DataFrame,
        write: Callable[[DataFrame], None],
    ) -> int:
        products = self._product_ids()
        resolved = fact_rows.select(*WAREHOUSE_SCHEMAS[name])
        orphan_count_df = (
            cleaned.groupBy(*PRODUCT_KEY)
            .count()
            .join(products, PRODUCT_KEY, "left_anti")
            .agg(F.sum("count"))
        )
        _, (orphan_count,) = run_concurrently(
            self.spark, partial(write, resolved), orphan_count_df.fillna(0).first
        )
        if orphan_count:
            log.warning(
                "%s: skipped %d rows that belong to no stored product",
                name,
                orphan_count,
            )
        return orphan_count
