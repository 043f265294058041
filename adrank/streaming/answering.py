"""Serve a stream of requests from tables that the daily job updates concurrently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from adrank.models import ModelFrames, union_model_scores
from adrank.schemas import DATE, INT, REQUESTS_SCHEMA, TEXT, schema_of
from adrank.serving.answers import overlap_stats, to_response_rows
from adrank.serving.requests import (
    NOT_FOUND,
    OK,
    answer_history,
    answer_recommendations,
)
from adrank.sources.dated_table import DatedTable
from adrank.sources.scratch import materialize, scratch_scope
from adrank.sources.serving_store import ServingStore
from adrank.streaming.runtime import Batch, Change, start_updating

RESPONSES_SCHEMA = schema_of(
    REQUESTS_SCHEMA,
    status=INT,
    date=DATE,
    products=ArrayType(TEXT),
    stats=TEXT,
    asked_on=DATE,
)
STATS_SCHEMA = schema_of(advertiser_id=TEXT, date=DATE, coincidence_pctg=TEXT)


def responses_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, f"{path}/answers", RESPONSES_SCHEMA, by="asked_on")


def stats_table(spark: SparkSession, path: str, stats_name: str) -> DatedTable:
    """Return the statistics table referenced by a response's ``stats`` column."""
    return DatedTable(spark, f"{path}/stats/{stats_name}", STATS_SCHEMA)


def start_serving_requests(
    requests: DataFrame, store: ServingStore, path: str, every: str | None = None
) -> StreamingQuery:
    """Append exactly one response per request to ``responses_table``.

    Every batch reads each model's table at a single committed version, so partially loaded dates
    are never visible and readers never block the daily job. Statistics are written once per pair
    of versions, and responses to stats requests reference that ``stats_table``. Requests to
    unknown endpoints get ``NOT_FOUND``.
    """

    def build_responses(batch: Batch) -> Change:
        batch.cleanup.enter_context(scratch_scope())
        # Stateful streams disable adaptive query execution, so join in the store's session.
        batch_requests = materialize(batch.rows, "calls", spark=store.spark)
        snapshot_id, lists = store.snapshot()
        recommendations = answer_recommendations(batch_requests, lists).drop("outcome")
        responses = recommendations.unionByName(
            answer_history(batch_requests, to_response_rows(union_model_scores(lists)))
        )
        stats_name = f"versions-{snapshot_id}" if snapshot_id else f"batch-{batch.id}"
        other_responses = _answer_non_list_requests(
            batch_requests, lists, path, stats_name
        )
        responses = responses.unionByName(other_responses, allowMissingColumns=True)
        products = coalesce("products", array())
        request_date = col("requested_at").cast("date")
        return Change(
            responses.withColumns({"products": products, "asked_on": request_date})
        )

    table = responses_table(requests.sparkSession, path)
    return start_updating(
        requests.dropDuplicates(["request_id"]), table, build_responses, path, every
    )


def _answer_non_list_requests(
    requests: DataFrame, lists: ModelFrames, path: str, stats_name: str
) -> DataFrame:
    """Handle stats and unknown-endpoint requests. Stats succeed if the models have any overlap."""
    endpoint = coalesce("endpoint", lit(""))
    stats = stats_table(requests.sparkSession, path, stats_name).latest()
    if not stats.notes and not requests.filter(endpoint == "stats").isEmpty():
        stats = stats.commit(overlap_stats(lists), complete=True)
    is_served = (endpoint == "stats") & lit(bool(stats.dates))
    return requests.filter(~endpoint.isin("recommendations", "history")).withColumns(
        {
            "status": when(is_served, OK).otherwise(NOT_FOUND),
            "stats": when(is_served, stats_name),
        }
    )
