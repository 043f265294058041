"""Reference implementations of the serving queries in DuckDB SQL."""

from adrank.operators.sql import DEADLINE, WITH_STORED, ctr_sql, row_number_sql

RECOMMENDATIONS = f"""{WITH_STORED}
SELECT model, advertiser_id, date, {row_number_sql("model, advertiser_id", "score")} AS rank, product_id
FROM scored WHERE date = loaded_through"""

RECOMMENDATION_HISTORY = f"""{WITH_STORED}
SELECT DISTINCT advertiser_id, model, date, product_id FROM stored
WHERE date BETWEEN DATE '2024-04-22' AND DATE '2024-04-29'"""

MODEL_OVERLAP_PRODUCTS = """
SELECT date, advertiser_id, product_id, click, impression, ctr, count
FROM serving_ctr JOIN serving_product USING (date, advertiser_id, product_id)"""

MODEL_OVERLAP_STATS = f"""
SELECT advertiser_id, date, printf('%.2f', count(*) / 20) AS coincidence_pctg
FROM ({MODEL_OVERLAP_PRODUCTS}) GROUP BY advertiser_id, date ORDER BY advertiser_id, date"""

FALLBACK_RECOMMENDATIONS = f"""{WITH_STORED},
newest AS (
    SELECT * FROM scored WHERE advertiser_id IN (FROM advertiser_ids)
    QUALIFY {row_number_sql("model, advertiser_id, product_id", "date DESC, score")} = 1)
SELECT model, advertiser_id, {row_number_sql("model, advertiser_id", "date DESC, score")} AS rank,
    product_id, date AS source_date, date < loaded_through AS stale
FROM newest QUALIFY rank <= 20"""

ANSWER_RECOMMENDATION_REQUESTS = f"""{WITH_STORED},
answers AS (
    SELECT model, advertiser_id,
        list(product_id ORDER BY score DESC NULLS LAST, product_id) AS found
    FROM scored WHERE date = loaded_through GROUP BY ALL)
SELECT request_id, CASE WHEN found IS NULL THEN 404 ELSE 200 END AS status,
    CASE WHEN found IS NOT NULL THEN 'ok'
         WHEN model IN ('top_ctr', 'top_product') THEN 'unavailable_advertiser'
         ELSE 'unknown_model' END AS outcome,
    coalesce(found, []) AS products
FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'recommendations')
LEFT JOIN answers USING (model, advertiser_id)"""

ANSWER_HISTORY_REQUESTS = f"""{WITH_STORED}
SELECT DISTINCT request_id, CASE WHEN s.model IS NULL THEN 404 ELSE 200 END AS status,
    s.model, s.date, s.product_id
FROM api_requests r LEFT JOIN stored s ON s.advertiser_id = r.advertiser_id
    AND s.date BETWEEN r.requested_at::DATE - 8 AND r.requested_at::DATE - 1
WHERE endpoint = 'history'"""

SERVED_LIST_AT_REQUEST = f"""{WITH_STORED},
days AS (SELECT DISTINCT model, date, {DEADLINE} AS visible_at FROM stored),
calls AS (
    SELECT request_id, requested_at, r.model, advertiser_id, max(date) AS date
    FROM api_requests r LEFT JOIN days d ON d.model = r.model AND visible_at <= requested_at
    WHERE endpoint = 'recommendations' AND r.model IN ('top_ctr', 'top_product') GROUP BY ALL)
SELECT request_id, date AS served_date,
    (epoch_us(requested_at) - epoch_us({DEADLINE})) // 60000000 AS age_minutes,
    count(product_id) AS list_length,
    first(product_id ORDER BY score DESC NULLS LAST, product_id) AS first_product
FROM calls LEFT JOIN scored USING (model, date, advertiser_id)
GROUP BY request_id, requested_at, date"""

ADVERTISER_AVAILABILITY = f"""{WITH_STORED}
SELECT model, advertiser_id, loaded_through, max(date) AS last_date,
    count(*) FILTER (date = loaded_through) > 0 AS available
FROM (SELECT * FROM marks, active) LEFT JOIN stored USING (model, advertiser_id)
GROUP BY model, advertiser_id, loaded_through"""

SERVING_COVERAGE_GAPS = f"""{WITH_STORED},
missing AS (
    SELECT model, advertiser_id, DATE '2024-04-24' + step::INT AS date
    FROM models, active, range(7) AS week(step)
    EXCEPT SELECT model, advertiser_id, date FROM stored),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model, advertiser_id ORDER BY date) AS n FROM missing)
SELECT model, advertiser_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days
FROM numbered GROUP BY model, advertiser_id, date - n::INT"""

SERVING_TABLE_AUDIT = f"""{WITH_STORED},
checked AS (
    SELECT *, {ctr_sql()} AS expected,
        coalesce(advertiser_id IN (FROM advertiser_ids), false) AS listed
    FROM stored),
counted AS (
    SELECT model, date, advertiser_id, count(*) - 20 AS too_long,
        count(*) - count(DISTINCT product_id) AS repeated_product,
        count(*) FILTER (NOT listed) AS inactive_advertiser,
        count(*) FILTER (model = 'top_ctr' AND CASE
            WHEN isfinite(ctr) AND isfinite(expected) THEN abs(ctr - expected) > 1e-9
            ELSE ctr IS DISTINCT FROM expected END) AS wrong_ctr
    FROM checked GROUP BY ALL)
SELECT model, date, advertiser_id, rule, violations FROM counted
UNPIVOT (violations FOR rule IN (too_long, repeated_product, inactive_advertiser, wrong_ctr))
WHERE violations > 0"""
