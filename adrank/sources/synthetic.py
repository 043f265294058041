"""Synthetic advertisers, catalogues and events at any scale, for load tests.

Every value is derived from a hash of the seed and its row's key. The output is therefore
independent of partitioning, and events get their product IDs without a join to the catalogue.
"""

from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence, when

from adrank.functions.draws import random_key, random_index, random_string, uniform
from adrank.schemas import ADS_FEED, EVENT_SCHEMAS, VIEWS_FEED
from adrank.sources.csv_tables import write_csv

# Generate each advertiser's events in blocks of this size to distribute work across the cluster.
BLOCK_SIZE = 10_000


@dataclass(frozen=True)
class Workload:
    """A configurable generator of synthetic traffic."""

    seed: int = 4
    products: int = 100
    events_per_advertiser: int = 4_000
    first_day: date = date(2024, 5, 1)
    days: int = 30
    click_rate: float = 0.01

    def advertisers(
        self, spark: SparkSession, active: int = 20, inactive: int = 5
    ) -> DataFrame:
        """Generate advertisers as (advertiser_id, active) rows."""
        advertiser_id = random_string(
            random_key(self.seed, "advertiser", "id"), ascii_uppercase + digits, 20
        )
        is_active = col("id") < active
        ids = spark.range(active + inactive)
        return ids.select(
            advertiser_id.alias("advertiser_id"), is_active.alias("active")
        )

    def catalog(self, advertisers: DataFrame) -> DataFrame:
        """Explode each advertiser into one row per product, adding product_id."""
        slots = advertisers.withColumn("slot", _explode_range(lit(self.products)))
        return slots.withColumn("product_id", self._product_in(col("slot"))).drop(
            "slot"
        )

    def product_views(self, advertisers: DataFrame) -> DataFrame:
        """Generate views distributed uniformly over the dates and each advertiser's catalogue."""
        return self._events(advertisers, VIEWS_FEED)[EVENT_SCHEMAS[VIEWS_FEED].names]

    def ad_events(self, advertisers: DataFrame) -> DataFrame:
        """Generate ad events distributed like views, each independently a click or impression."""
        is_click = uniform(random_key(self.seed, "type", "event")) < self.click_rate
        event_type = when(is_click, "click").otherwise("impression")
        return self._events(advertisers, ADS_FEED).withColumn("type", event_type)[
            EVENT_SCHEMAS[ADS_FEED].names
        ]

    def write_inputs(
        self, spark: SparkSession, raw_dir: str, active: int, inactive: int
    ) -> None:
        """Write the daily job's three CSV inputs, with the event logs sorted by date."""
        advertisers = self.advertisers(spark, active, inactive)
        write_csv(
            advertisers.filter("active").drop("active"), f"{raw_dir}/advertiser_ids.csv"
        )
        write_csv(
            self.ad_events(advertisers).orderBy("date"), f"{raw_dir}/{ADS_FEED}.csv"
        )
        write_csv(
            self.product_views(advertisers).orderBy("date"),
            f"{raw_dir}/{VIEWS_FEED}.csv",
        )

    def _product_in(self, slot: Column) -> Column:
        key = random_key(self.seed, "product", "advertiser_id", slot)
        return random_string(key, ascii_lowercase + digits, 6)

    def _events(self, advertisers: DataFrame, feed: str) -> DataFrame:
        num_events = self.events_per_advertiser
        blocks = advertisers.select(
            "advertiser_id",
            _explode_range(lit(-(-num_events // BLOCK_SIZE)).cast("long")).alias(
                "block"
            ),
        )
        num_partitions = advertisers.sparkSession.sparkContext.defaultParallelism
        events = (
            blocks.repartition(num_partitions, "advertiser_id", "block")
            .withColumn(
                "place",
                _explode_range(
                    least(lit(BLOCK_SIZE), num_events - col("block") * BLOCK_SIZE)
                ),
            )
            .withColumn(
                "event", random_key(self.seed, feed, "advertiser_id", "block", "place")
            )
            .withColumn(
                "slot",
                random_index(random_key(self.seed, "slot", "event"), self.products),
            )
        )
        day_offset = random_index(random_key(self.seed, "date", "event"), self.days)
        event_date = date_add(lit(self.first_day), day_offset)
        return events.withColumns(
            {"product_id": self._product_in(col("slot")), "date": event_date}
        )


def _explode_range(size: Column) -> Column:
    return explode(when(size > 0, sequence(lit(0), size - 1)))
