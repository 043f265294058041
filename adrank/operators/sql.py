"""Reference implementation of the core business rules as DuckDB common table expressions.

Each package's ``sql`` module builds on these to define the expected results of its queries,
favoring clarity over scalability. The tests compare the Spark jobs with those reference queries.
"""


def ctr_sql(click: str = "click", impression: str = "impression") -> str:
    return f"""CASE WHEN {impression} > 0 THEN {click}::DOUBLE / {impression}
                    WHEN {click} > 0 THEN 'Infinity'::DOUBLE END"""


def row_number_sql(partition_by: str, score: str) -> str:
    return f"""(row_number() OVER (
        PARTITION BY {partition_by} ORDER BY {score} DESC NULLS LAST, product_id))::INT"""


TYPE_COUNTS = """count(*) FILTER (type = 'click') AS click,
    count(*) FILTER (type = 'impression') AS impression"""

DEADLINE = "(date + INTERVAL 40 HOUR)"


def ctr_scores_sql(events: str) -> str:
    return f"""SELECT *, {ctr_sql()} AS ctr FROM (
        SELECT date, advertiser_id, product_id, {TYPE_COUNTS} FROM {events} GROUP BY ALL)"""


def view_scores_sql(events: str) -> str:
    return f"SELECT date, advertiser_id, product_id, count(*) AS count FROM {events} GROUP BY ALL"


def ctr_lists_sql(events: str) -> str:
    return f"""SELECT * FROM ({ctr_scores_sql(events)})
        QUALIFY {row_number_sql("date, advertiser_id", "ctr")} <= 20"""


def view_lists_sql(events: str) -> str:
    return f"""SELECT * FROM ({view_scores_sql(events)})
        QUALIFY {row_number_sql("date, advertiser_id", "count")} <= 20"""


def union_models_sql(ctr_table: str, view_table: str) -> str:
    return f"""SELECT 'top_ctr' AS model, * FROM {ctr_table}
        UNION ALL BY NAME SELECT 'top_product' AS model, * FROM {view_table}"""


# ``logs`` holds all events; ``ads`` and ``views`` hold those with no missing values. ``listed_*``
# repeats an event for each listing of its advertiser; ``active_*`` uses deduplicated listings.
WITH_EVENTS = f"""
WITH active AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id <> ''),
logs AS (
    SELECT 'ads_views' AS feed, * FROM ads_views
    UNION ALL BY NAME SELECT 'product_views' AS feed, * FROM product_views),
complete AS (
    SELECT * FROM logs WHERE advertiser_id <> '' AND product_id <> '' AND date IS NOT NULL
    AND (feed = 'product_views' OR type <> '')),
ads AS (SELECT * FROM complete WHERE feed = 'ads_views'),
views AS (SELECT * FROM complete WHERE feed = 'product_views'),
listed_logs AS (
    SELECT logs.* FROM logs JOIN advertiser_ids USING (advertiser_id) WHERE advertiser_id <> ''),
listed_ads AS (SELECT * FROM ads JOIN advertiser_ids USING (advertiser_id)),
listed_views AS (SELECT * FROM views JOIN advertiser_ids USING (advertiser_id)),
active_events AS (SELECT * FROM complete JOIN active USING (advertiser_id)),
active_ads AS (SELECT * FROM ads JOIN active USING (advertiser_id)),
active_views AS (SELECT * FROM views JOIN active USING (advertiser_id)),
ctr_lists AS ({ctr_lists_sql("listed_ads")}),
view_lists AS ({view_lists_sql("listed_views")}),
rankings AS ({union_models_sql("ctr_lists", "view_lists")})"""

# ``stored`` unions both serving tables; ``scored`` adds each row's score and load watermark.
WITH_STORED = f"""{WITH_EVENTS},
models AS (SELECT unnest(['top_ctr', 'top_product']) AS model),
stored AS ({union_models_sql("serving_ctr", "serving_product")}),
marks AS (
    SELECT model, coalesce(max(date), DATE '2024-04-01') AS loaded_through
    FROM models LEFT JOIN stored USING (model) GROUP BY model),
scored AS (
    SELECT model, date, advertiser_id, product_id, loaded_through,
        coalesce(CASE WHEN NOT isnan(ctr) THEN ctr END, count) AS score
    FROM stored JOIN marks USING (model))"""

# ``checked`` holds every delivered data line, with its validation outcome and event columns.
WITH_LINES = rf"""{WITH_EVENTS},
files AS (
    SELECT file_name, feed, list_filter(
        string_split_regex(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n|\r$'),
        lambda line: line <> '') AS lines
    FROM raw_files WHERE feed IN ('ads_views', 'product_views')),
records AS (
    SELECT file_name, feed, place,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM (SELECT file_name, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM files)),
bound AS (
    SELECT file_name, r.feed, h.fields AS header, r.fields,
        r.fields[list_position(h.fields, 'advertiser_id')] AS advertiser_id,
        r.fields[list_position(h.fields, 'product_id')] AS product_id,
        CASE WHEN r.feed = 'ads_views' THEN r.fields[list_position(h.fields, 'type')] END AS type,
        r.fields[list_position(h.fields, 'date')] AS written,
        CASE WHEN regexp_full_match(written, '\d{{4}}-\d\d?-\d\d?') AND written NOT LIKE '0000%'
            THEN try_cast(written AS DATE) END AS date
    FROM records r JOIN records h USING (file_name) WHERE h.place = 1 AND r.place > 1),
checked AS (
    SELECT file_name, feed, advertiser_id, product_id, type, date, CASE
        WHEN header IS NULL OR NOT list_has_all(header, ['advertiser_id', 'product_id', 'date'])
            OR (feed = 'ads_views' AND NOT list_contains(header, 'type')) THEN 'bad_header'
        WHEN fields IS NULL OR len(fields) <> len(header) THEN 'malformed'
        WHEN '' IN (advertiser_id, product_id, type, written) THEN 'missing_value'
        WHEN date IS NULL THEN 'bad_date'
        ELSE 'accepted' END AS outcome
    FROM bound)"""
