"""Readers for the input Parquet tables, each stored at ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.schemas import ADS_FEED, VIEWS_FEED

TABLE_SCHEMAS = {
    "advertiser_ids": schemas.ADVERTISER_IDS_SCHEMA,
    **schemas.LANDED_EVENT_SCHEMAS,
    "raw_files": schemas.DELIVERIES_SCHEMA,
    "serving_ctr": schemas.CTR_LISTS_SCHEMA,
    "serving_product": schemas.VIEW_LISTS_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reads tables from a data directory on demand, so unused tables need not exist."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def active(self) -> DataFrame:
        """The list of active advertisers."""
        return self.read("advertiser_ids")

    @property
    def ads(self) -> DataFrame:
        """One row per ad event."""
        return self.read(ADS_FEED)

    @property
    def views(self) -> DataFrame:
        """One row per product page view."""
        return self.read(VIEWS_FEED)

    @property
    def logs(self) -> dict[str, DataFrame]:
        """Both event logs, keyed by feed."""
        return {ADS_FEED: self.ads, VIEWS_FEED: self.views}

    @property
    def deliveries(self) -> DataFrame:
        """One row per delivered CSV file, unparsed."""
        return self.read("raw_files")

    @property
    def serving(self) -> dict[str, DataFrame]:
        """A dump of both serving tables, keyed by model name."""
        return {
            TOP_CTR.name: self.read("serving_ctr"),
            TOP_PRODUCT.name: self.read("serving_product"),
        }

    @property
    def requests(self) -> DataFrame:
        """One row per logged request to the serving API."""
        return self.read("api_requests")
