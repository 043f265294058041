"""Reference SQL (DuckDB) for the output of the write jobs and their individual steps."""

from adrank.operators.sql import (
    DEADLINE,
    WITH_EVENTS,
    WITH_LINES,
    WITH_STORED,
    union_models_sql,
    ctr_lists_sql,
    ctr_scores_sql,
    ctr_sql,
    row_number_sql,
    view_lists_sql,
    view_scores_sql,
)
from adrank.serving.sql import MODEL_OVERLAP_PRODUCTS


def _rankings_sql(events: str) -> str:
    ctr_query = ctr_lists_sql(f"(FROM {events} WHERE feed = 'ads_views')")
    views_query = view_lists_sql(f"(FROM {events} WHERE feed = 'product_views')")
    return union_models_sql(f"({ctr_query})", f"({views_query})")


TOP_CTR = f"{WITH_EVENTS} SELECT * FROM ctr_lists"

TOP_PRODUCT = f"{WITH_EVENTS} SELECT * FROM view_lists"

DAILY_PIPELINE = f"""{WITH_EVENTS}
SELECT * FROM rankings WHERE date BETWEEN DATE '2024-05-24' AND DATE '2024-05-30'"""

INCREMENTAL_LOAD = f"""{WITH_STORED},
loaded AS (
    SELECT * FROM stored UNION ALL
    SELECT rankings.* FROM rankings JOIN marks USING (model)
    WHERE date > loaded_through AND date <= DATE '2024-05-03')
SELECT * FROM loaded WHERE date >= DATE '2024-04-27'"""

# Each date is loaded by the first run that sees events for a completed day on or after that date.
DAILY_REFRESH_SCHEDULE = f"""{WITH_EVENTS},
runs AS (SELECT make_timestamp(2024, 5, unnest([24, 25, 28, 29]), 16, 0, 0) AS run_at),
events AS (SELECT * FROM listed_ads UNION ALL SELECT * FROM listed_views),
reach AS (
    SELECT feed, run_at, max(date) AS newest
    FROM events JOIN runs ON landed_at <= run_at AND date < run_at::DATE GROUP BY ALL),
loads AS (
    SELECT feed, date, min(run_at) AS run_at
    FROM (SELECT DISTINCT feed, date FROM events) JOIN reach USING (feed)
    WHERE date BETWEEN DATE '2024-05-22' AND newest GROUP BY ALL),
counted AS (SELECT * FROM events JOIN loads USING (feed, date) WHERE landed_at <= run_at)
{_rankings_sql("counted")}"""

RAW_CSV_VALIDATION = f"""{WITH_LINES}
SELECT file_name, feed, count(outcome) AS data_lines,
    count(*) FILTER (outcome = 'bad_header') AS bad_header,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'missing_value') AS missing_value,
    count(*) FILTER (outcome = 'bad_date') AS bad_date,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM (SELECT file_name, feed FROM files) LEFT JOIN checked USING (file_name, feed) GROUP BY ALL"""

REDELIVERED_FILES = """
SELECT file_name, feed,
    first_value(file_name) OVER (PARTITION BY feed, body ORDER BY landed_at, file_name)
        AS original_file,
    count(*) OVER (PARTITION BY feed, body) AS copies, strlen(body) AS body_bytes
FROM raw_files QUALIFY file_name <> original_file"""

RAW_CSV_TO_RECOMMENDATIONS = f"""{WITH_LINES},
events AS (
    SELECT * FROM checked JOIN advertiser_ids USING (advertiser_id)
    WHERE outcome = 'accepted' AND date BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
    QUALIFY date = max(date) OVER (PARTITION BY feed))
SELECT model, advertiser_id, date,
    {row_number_sql("model, advertiser_id", "coalesce(ctr, count)")} AS rank,
    product_id, coalesce(ctr, count) AS score
FROM ({_rankings_sql("events")})"""


def _run_from_archive_sql(before: str, as_of: str) -> str:
    landed_events = f"(FROM events WHERE landed_at <= TIMESTAMP '{as_of} 16:00:00')"
    return f"""SELECT * FROM (
        FROM {before} UNION ALL
        FROM ({_rankings_sql(landed_events)}) ranked WHERE date < DATE '{as_of}' AND date > (
            SELECT coalesce(max(date), DATE '2024-04-01') FROM {before} WHERE model = ranked.model))
        WHERE date >= DATE '{as_of}' - 7"""


ARCHIVE_DAILY_REFRESH = f"""{WITH_STORED},
events AS (SELECT * FROM listed_ads UNION ALL SELECT * FROM listed_views),
first_run AS ({_run_from_archive_sql("stored", "2024-05-02")}),
second_run AS ({_run_from_archive_sql("first_run", "2024-05-30")}),
third_run AS ({_run_from_archive_sql("second_run", "2024-05-31")})
SELECT DATE '2024-05-02' AS as_of, * FROM first_run
UNION ALL SELECT DATE '2024-05-30', * FROM second_run
UNION ALL SELECT DATE '2024-05-31', * FROM third_run"""

EVENT_LOG_ARCHIVE = f"""{WITH_EVENTS}
SELECT feed, date, count(*) AS row_count, count(DISTINCT advertiser_id) AS advertisers,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM logs WHERE date IS NOT NULL GROUP BY ALL"""

RECOMMENDATION_JSON_EXPORT = f"""{WITH_STORED}
SELECT model, advertiser_id, date,
    to_json(list({{'product_id': product_id}} ORDER BY score DESC NULLS LAST, product_id))::VARCHAR
        AS body
FROM scored WHERE date = loaded_through GROUP BY ALL"""

VIEW_COUNTS_SORTED_EXPORT = f"""{WITH_EVENTS}
SELECT row_number() OVER (ORDER BY date, advertiser_id, count DESC, product_id) AS position, *
FROM ({view_scores_sql("listed_views")})"""

RETENTION_SWEEP = f"""{WITH_STORED}
SELECT model, date, count(*) AS rows_before,
    count(*) FILTER (date > DATE '2024-04-24') AS rows_after
FROM stored GROUP BY ALL"""

SERVING_TABLE_REPAIR = f"""{WITH_STORED},
survivors AS (
    SELECT * REPLACE ({ctr_sql()} AS ctr) FROM stored
    QUALIFY row_number() OVER (PARTITION BY model, date, advertiser_id, product_id
        ORDER BY impression DESC, click DESC, count DESC) = 1)
SELECT * FROM survivors
QUALIFY {row_number_sql("model, date, advertiser_id", "coalesce(ctr, count)")} <= 20"""

LATE_EVENT_BACKFILL = f"""{WITH_EVENTS},
in_time AS (SELECT * FROM listed_ads WHERE landed_at <= {DEADLINE})
SELECT date, advertiser_id, product_id,
    CASE WHEN o.click IS NULL THEN 'insert' WHEN n.click IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    o.click AS old_click, o.impression AS old_impression,
    n.click AS new_click, n.impression AS new_impression
FROM ({ctr_lists_sql("in_time")}) o FULL JOIN ctr_lists n USING (date, advertiser_id, product_id)
WHERE o.click IS DISTINCT FROM n.click OR o.impression IS DISTINCT FROM n.impression"""

ACTIVE_LIST_SYNC = f"""{WITH_EVENTS},
lists AS (
    SELECT *, advertiser_id IN (SELECT advertiser_id FROM serving_product) AS was_listed,
        advertiser_id IN (FROM active) AS is_listed
    FROM ({view_lists_sql("views")}) WHERE date BETWEEN DATE '2024-05-24' AND DATE '2024-05-30')
SELECT advertiser_id,
    CASE WHEN NOT was_listed THEN 'added' WHEN NOT is_listed THEN 'removed' ELSE 'kept' END
        AS action,
    count(*) FILTER (was_listed) AS rows_before, count(*) FILTER (is_listed) AS rows_after,
    coalesce(sum(count) FILTER (is_listed), 0)::BIGINT AS views_after
FROM lists WHERE was_listed OR is_listed GROUP BY ALL"""

RECOMMENDATION_SPELLS = f"""{WITH_STORED},
days AS (
    SELECT *, dense_rank() OVER (PARTITION BY model, advertiser_id, product_id ORDER BY date) AS n
    FROM scored)
SELECT model, advertiser_id, product_id, min(date) AS valid_from,
    nullif(max(date), loaded_through) AS valid_to, count(DISTINCT date)::INT AS days
FROM days GROUP BY model, advertiser_id, product_id, loaded_through, date - n::INT"""

ACTIVE_AD_EVENTS = f"""{WITH_EVENTS}
SELECT * EXCLUDE (feed) FROM listed_logs WHERE feed = 'ads_views'"""

ACTIVE_VIEWS = f"""{WITH_EVENTS}
SELECT * EXCLUDE (feed, type) FROM listed_logs WHERE feed = 'product_views'"""

DAILY_AD_COUNTS = f"{WITH_EVENTS} SELECT * EXCLUDE (ctr) FROM ({ctr_scores_sql('ads')})"

DAILY_VIEW_COUNTS = f"{WITH_EVENTS} {view_scores_sql('views')}"

ORDERED_VIEW_COUNTS = (
    f"{DAILY_VIEW_COUNTS} ORDER BY date, advertiser_id, count DESC, product_id"
)

CTR_RANKS = f"""{WITH_EVENTS}
SELECT *, {row_number_sql("date, advertiser_id", "ctr")} AS rank FROM ({ctr_lists_sql("ads")})"""

VIEW_RANKS = f"""{WITH_EVENTS}
SELECT *, {row_number_sql("date, advertiser_id", "count")} AS rank FROM ({view_lists_sql("views")})"""

LOAD_MARKS = f"{WITH_STORED} SELECT * FROM marks"

UNLOADED_ROWS = f"""{WITH_STORED}
SELECT rankings.* FROM rankings JOIN marks USING (model)
WHERE date > loaded_through AND date <= DATE '2024-05-30'"""

IMPORTED_LISTS = f"{WITH_STORED} SELECT * FROM stored"

APPENDED_VIEW_LISTS = (
    f"{WITH_EVENTS} FROM serving_product UNION ALL BY NAME FROM view_lists"
)

RETAINED_LISTS = f"{WITH_STORED} SELECT * FROM stored WHERE date >= DATE '2024-04-24'"

# CSV does not distinguish an empty string from null.
CTR_LISTS_AS_CSV = """
SELECT * REPLACE (nullif(advertiser_id, '') AS advertiser_id, nullif(product_id, '') AS product_id)
FROM serving_ctr"""

RECOMPUTED_RATES = f"SELECT *, {ctr_sql()} AS recomputed_ctr FROM serving_ctr"

DELIVERED_DAYS = f"""{WITH_LINES}
SELECT feed, date, count(*) AS lines FROM checked
WHERE outcome IN ('accepted', 'bad_date') GROUP BY ALL"""

STORED_DAYS = f"""{WITH_STORED}
SELECT model, strftime(date, '%Y-%m-%d') AS day, count(*) AS row_count FROM stored GROUP BY ALL"""

NEWEST_ROWS = f"""{WITH_STORED}
SELECT stored.* FROM stored JOIN marks USING (model) WHERE date = loaded_through"""

ORDERED_CURRENT_ROWS = f"""{WITH_STORED}
SELECT * EXCLUDE (loaded_through) FROM scored WHERE date = loaded_through
ORDER BY model, advertiser_id, score DESC NULLS LAST, product_id"""

SERVABLE_ADVERTISERS = f"""{WITH_STORED}
SELECT DISTINCT advertiser_id, model FROM scored JOIN active USING (advertiser_id)
WHERE date = loaded_through"""

REQUESTED_LISTS = f"""{WITH_STORED}
SELECT * FROM stored WHERE advertiser_id IN (SELECT advertiser_id FROM api_requests)"""

TAGGED_PRODUCTS = (
    f"{WITH_STORED} SELECT model, date, advertiser_id, product_id FROM stored"
)

STORED_PRODUCTS = f"""{WITH_STORED}
SELECT DISTINCT advertiser_id, model, date, product_id FROM stored"""

RECENT_ROWS = f"""{WITH_STORED}
SELECT * FROM stored WHERE date BETWEEN DATE '2024-04-22' AND DATE '2024-04-29'"""

HISTORY_WINDOWS = """
SELECT DISTINCT request_id,
    requested_at::DATE - 8 AS first_date, requested_at::DATE - 1 AS last_date
FROM api_requests WHERE endpoint = 'history'"""

OVERLAP_COUNTS = f"""
SELECT advertiser_id, date, count(*) AS shared FROM ({MODEL_OVERLAP_PRODUCTS}) GROUP BY ALL"""

OVERLAP_SHARES = (
    f"SELECT *, (shared / 20)::DECIMAL(22, 2) AS share FROM ({OVERLAP_COUNTS})"
)

OVERLAP_HISTOGRAM = f"""
SELECT printf('%.2f', shared / 20) AS coincidence_pctg, count(*) AS lists
FROM ({OVERLAP_COUNTS}) GROUP BY ALL"""
