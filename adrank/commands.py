"""CLI commands. Each ``@command`` function is a subcommand whose parameters become its options.

A returned DataFrame is printed as JSON lines, or saved with ``--save``.
"""

import inspect
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import queries as analytics_queries
from adrank.analytics import sampling, sketches
from adrank.functions.dates import today
from adrank.learning import clicks
from adrank.learning import queries as learning_queries
from adrank.plans import (
    archive,
    daily,
    daily_counts,
    exports,
    ingest,
    loading,
    maintenance,
    steps,
)
from adrank.plans import queries as plans_queries
from adrank.plans.spells import SpellHistory
from adrank.schemas import ADS_FEED, VIEWS_FEED
from adrank.serving import answers, audit
from adrank.serving import queries as serving_queries
from adrank.sources.dated_table import open_table
from adrank.sources.deliveries import open_inbox
from adrank.sources.editions import current_edition, replaced_editions
from adrank.sources.serving_store import ServingStore
from adrank.sources.synthetic import Workload
from adrank.sources.tables import TABLE_SCHEMAS, Tables
from adrank.streaming import answering, intake, lists, monitors
from adrank.streaming.runtime import await_all, current_lists, read_stream

COMMANDS: dict[str, Callable] = {}

# Queries that need only a data directory as input, keyed by name.
QUERIES = {
    name: function
    for module in (
        plans_queries,
        serving_queries,
        analytics_queries,
        learning_queries,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def refresh_from_csv(
    store: ServingStore,
    raw: str,
    work: str,
    as_of: date | None = None,
    multiline: bool = False,
) -> None:
    """Run the daily job from the three CSV inputs: filter, rank, load and expire."""
    daily.refresh_from_csv(store, raw, work, as_of, multiline)


@command
def filter_stage(
    spark: SparkSession, raw: str, work: str, multiline: bool = False
) -> None:
    """Run only the daily job's first stage: filter events to active advertisers."""
    daily.filter_stage(spark, raw, work, multiline)


@command
def rank_stage(spark: SparkSession, work: str) -> None:
    """Run only the daily job's second stage: rank products from both filtered logs."""
    daily.rank_stage(spark, work)


@command
def load_stage(store: ServingStore, work: str, as_of: date | None = None) -> None:
    """Run only the daily job's last stage: load new dates and expire old ones."""
    with store.exclusive():
        daily.load_stage(store, work, as_of or today())


@command
def refresh(
    store: ServingStore,
    data: Tables,
    archived: str | None = None,
    ingested: str | None = None,
    as_of: date | None = None,
) -> None:
    """Run the daily job incrementally from Parquet logs, ranking only pending dates."""
    if archived and ingested:
        raise ValueError(
            "the logs come from an archive or from an ingest, not from both"
        )
    if archived:
        daily.refresh_from_archive(store, archived, data.logs, data.active, as_of)
    else:
        logs = (
            ingest.read_ingested_logs(data.spark, ingested) if ingested else data.logs
        )
        daily.refresh(store, logs, data.active, as_of)


@command
def replay(store: ServingStore, data: Tables, runs: list[datetime]) -> None:
    """Replay past daily runs using only the events that had landed by each run time."""
    daily.replay_runs(store, data.logs, data.active, runs)


@command
def recommendations(store: ServingStore, advertiser: str, model: str) -> DataFrame:
    """Show an advertiser's current recommendations from one model, in rank order."""
    return answers.get_advertiser_recommendations(
        store.read(), advertiser, model, strict=True
    )


@command
def history(
    store: ServingStore, advertiser: str, as_of: date | None = None
) -> DataFrame:
    """Show an advertiser's recommendations from both models over the last eight days."""
    return answers.get_advertiser_history(store.read(), advertiser, as_of, strict=True)


@command
def stats(store: ServingStore) -> DataFrame:
    """Show the overlap between the two models per advertiser and stored date."""
    return answers.overlap_stats(store.read(), strict=True)


@command
def availability(store: ServingStore, data: Tables) -> DataFrame:
    """Show whether each model can currently serve each active advertiser."""
    return audit.check_availability(store.read(), data.active)


@command
def gaps(store: ServingStore, data: Tables, as_of: date | None = None) -> DataFrame:
    """Show dates in the retention window on which an active advertiser has no list."""
    return audit.find_coverage_gaps(store.read(), data.active, as_of or today())


@command
def audit_lists(store: ServingStore, data: Tables) -> DataFrame:
    """Show stored lists that fail a validation rule."""
    return audit.audit_lists(store.read(), data.active)


@command
def import_lists(store: ServingStore, data: Tables) -> DataFrame:
    """Bootstrap an empty store from a dump of existing serving tables in a data directory."""
    with store.exclusive():
        store.import_rows(data.serving)
    return audit.daily_row_counts(store.read())


@command
def sweep(store: ServingStore, as_of: date | None = None) -> DataFrame:
    """Apply retention without loading new dates, report the result and log unused directories."""
    return loading.sweep(store, as_of or today())


@command
def repair(store: ServingStore) -> None:
    """Clean up duplicate inserts and manual reloads in both serving tables."""
    maintenance.repair_store(store)


@command
def backfill(store: ServingStore, data: Tables) -> DataFrame:
    """Backfill stored CTR lists with late-arriving events."""
    return maintenance.backfill_store(store, data.ads, data.active)


@command
def sync(store: ServingStore, data: Tables) -> DataFrame:
    """Backfill lists for newly active advertisers and remove inactive advertisers."""
    return maintenance.sync_store(store, data.logs, data.active)


@command
def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the published rows of a serving table, merge target or streaming output table."""
    return current_lists(open_table(spark, table).read())


@command
def leftovers(spark: SparkSession, table: str) -> None:
    """Print the unused directories of a table, stage output or export."""
    if current_edition(spark, table):
        unused_paths = replaced_editions(spark, table)
    else:
        unused_paths = open_table(spark, table).unused_folders()
    for path in unused_paths:
        print(path)


@command
def record_spells(store: ServingStore, out: str) -> None:
    """Merge the store's new dates into the persistent history of list membership."""
    SpellHistory(store.spark, out).merge(store.read())


@command
def merge_counts(data: Tables, batch: int, out: str) -> None:
    """Merge a data directory's events into the daily counts table as one numbered batch."""
    table = daily_counts.open_daily_counts(data.spark, out)
    daily_counts.merge_batch(table, batch, data.ads, data.views)


@command
def validate_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Count the data lines in each delivered file by validation outcome."""
    deliveries = open_inbox(spark, inbox)
    return ingest.count_outcomes(deliveries.files, deliveries.lines())


@command
def ingest_inbox(spark: SparkSession, inbox: str, out: str) -> DataFrame:
    """Ingest delivered CSV files into event tables and count the quarantined lines and files."""
    ingest.ingest(open_inbox(spark, inbox).lines(), out)
    return ingest.read_quarantine(spark, out).groupBy("feed", "reason").count()


@command
def archive_logs(
    data: Tables, out: str, until: datetime | None = None, replace: bool = False
) -> None:
    """Append newly landed events from both logs to a date-partitioned archive."""
    if replace and until:
        raise ValueError(
            "a date is replaced by all of its events, whenever they landed"
        )
    if replace:
        archive.replace_dates(data.spark, data.logs, out)
    else:
        archive.archive_logs(data.spark, data.logs, out, until)


@command
def sync_logs(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Add new events from full snapshots of the CSV logs to an archive."""
    return archive.sync_whole_logs(spark, raw, out)


@command
def export_answers(store: ServingStore, out: str) -> None:
    """Export a precomputed JSON response for each advertiser."""
    exports.export_answers(store.read(), out)


@command
def export_view_counts(data: Tables, out: str) -> None:
    """Export daily view counts for active advertisers as globally sorted CSV files."""
    exports.export_view_counts(data.views, data.active, out)


@command
def sample_ads(data: Tables, out: str, seed: int = 0) -> DataFrame:
    """Write all clicks and a weighted 10 percent sample of impressions."""
    return sampling.write_sample(data.ads, out, seed=seed)


@command
def sketch_products(data: Tables, out: str) -> DataFrame:
    """Write daily sketches of advertised products and estimate trailing-week distinct counts."""
    sketches.write_product_sketches(data.ads, out)
    return sketches.estimate_weekly_distinct_products(data.spark, out)


@command
def fit_click_model(data: Tables, model_dir: str, as_of: date | None = None) -> None:
    """Train a click probability model on data before a cutoff date and save it."""
    clicks.fit_click_model(data.ads, data.views, as_of or today(), model_dir)


@command
def score_clicks(data: Tables, model_dir: str) -> DataFrame:
    """Apply a saved click model to dates on or after its training cutoff."""
    return clicks.score_trials(data.ads, model_dir)


@command
def query(data: Tables, name: str, as_of: date | None = None) -> DataFrame:
    """Run a named report, model, pipeline step or trial job on a data directory."""
    query_fn = QUERIES[name]
    if "as_of" in inspect.signature(query_fn).parameters:
        return query_fn(data.spark, data.folder, as_of=as_of or today())
    if as_of:
        raise ValueError(f"{name} does not depend on a date")
    return query_fn(data.spark, data.folder)


@command
def generate(
    spark: SparkSession,
    out: str,
    active: int = 20,
    inactive: int = 5,
    products: int = Workload.products,
    events: int = Workload.events_per_advertiser,
    first_day: date = Workload.first_day,
    seed: int = Workload.seed,
) -> None:
    """Generate synthetic data for the daily job's three CSV inputs, at any scale."""
    Workload(seed, products, events, first_day).write_inputs(
        spark, out, active, inactive
    )


def _read_table_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    return read_stream(spark, f"{source}/{table}", TABLE_SCHEMAS[table])


@command
def stream_ingest(
    spark: SparkSession, inbox: str, out: str, every: str | None = None
) -> None:
    """Ingest CSV deliveries as they land, skipping redelivered files."""
    await_all(intake.start_ingest(spark, inbox, out, every))


@command
def stream_filter(
    data: Tables, source: str, out: str, every: str | None = None
) -> None:
    """Filter both event streams to active advertisers."""
    logs = {
        feed: _read_table_stream(data.spark, source, feed)
        for feed in (ADS_FEED, VIEWS_FEED)
    }
    await_all(*intake.start_active_filter(logs, data.active, out, every))


@command
def stream_top_ctr(
    data: Tables, source: str, out: str, every: str | None = None
) -> None:
    """Maintain the CTR lists from a stream, updating them when late events arrive."""
    ads = _read_table_stream(data.spark, source, ADS_FEED)
    await_all(lists.start_top_ctr(ads, data.active, out, every))


@command
def stream_top_product(
    data: Tables, source: str, out: str, every: str | None = None
) -> None:
    """Publish each day's most-viewed product lists once, when the day closes."""
    views = _read_table_stream(data.spark, source, VIEWS_FEED)
    await_all(lists.start_closed_day_top_product(views, data.active, out, every))


@command
def stream_overlap(
    data: Tables, source: str, out: str, every: str | None = None
) -> None:
    """Maintain model overlap statistics from both event streams."""
    ads, views = (
        _read_table_stream(data.spark, source, feed) for feed in (ADS_FEED, VIEWS_FEED)
    )
    await_all(lists.start_model_overlap(ads, views, data.active, out, every))


@command
def stream_ad_runs(
    data: Tables, source: str, out: str, every: str | None = None
) -> None:
    """Track runs of consecutive days on which each product was advertised."""
    ads = _read_table_stream(data.spark, source, ADS_FEED)
    await_all(monitors.start_ad_runs(ads, data.active, out, every))


@command
def stream_requests(
    data: Tables, source: str, out: str, every: str | None = None
) -> None:
    """Count serving requests and errors in sliding one-hour windows."""
    requests = _read_table_stream(data.spark, source, "api_requests")
    await_all(monitors.start_request_windows(requests, data.active, out, every))


@command
def stream_alerts(
    spark: SparkSession, source: str, out: str, every: str | None = None
) -> None:
    """Emit an alert as soon as a product's daily clicks spike relative to its impressions."""
    await_all(
        monitors.start_click_burst_alerts(
            _read_table_stream(spark, source, ADS_FEED), out, every
        )
    )


@command
def stream_answers(
    store: ServingStore, source: str, out: str, every: str | None = None
) -> None:
    """Serve incoming requests from a store, even while it is being refreshed."""
    requests = _read_table_stream(store.spark, source, "api_requests")
    await_all(answering.start_serving_requests(requests, store, out, every))
