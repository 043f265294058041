"""Reference SQL (DuckDB) for the exact reports."""

from adrank.operators.sql import (
    DEADLINE,
    TYPE_COUNTS,
    WITH_EVENTS,
    union_models_sql,
    ctr_scores_sql,
    ctr_sql,
    row_number_sql,
    view_scores_sql,
)

_WITH_LISTS = f"""{WITH_EVENTS},
ctr_scores AS ({ctr_scores_sql("active_ads")}),
view_scores AS ({view_scores_sql("active_views")}),
candidates AS (
    SELECT model, date, advertiser_id, product_id, coalesce(ctr, count) AS score,
        {row_number_sql("model, date, advertiser_id", "coalesce(ctr, count)")} AS place
    FROM ({union_models_sql("ctr_scores", "view_scores")})),
lists AS (SELECT * FROM candidates WHERE place <= 20)"""

_TRAFFIC_COUNTS = f"{TYPE_COUNTS}, count(*) FILTER (feed = 'product_views') AS views"

_FOLDED = """translate(regexp_replace(advertiser_id, '^ +| +$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

EVENT_TYPE_COUNTS = f"""{WITH_EVENTS}
SELECT date, advertiser_id, product_id, type, count(*) AS count FROM listed_ads GROUP BY ALL"""

PRODUCT_DAILY_CTR = f"{WITH_EVENTS} {ctr_scores_sql('listed_ads')}"

EVENT_QUALITY_REPORT = f"""{WITH_EVENTS}
SELECT feed, landed_at::DATE AS landed_date, count(*) AS events,
    count(*) FILTER (coalesce(advertiser_id, '') = '') AS no_advertiser,
    count(*) FILTER (coalesce(product_id, '') = '') AS no_product,
    count(*) FILTER (feed = 'ads_views' AND coalesce(type, '') = '') AS no_type,
    count(*) FILTER (date IS NULL) AS no_date,
    count(*) FILTER (type NOT IN ('', 'click', 'impression')) AS other_type,
    count(*) FILTER (advertiser_id LIKE ' %' OR advertiser_id LIKE '% '
        OR product_id LIKE ' %' OR product_id LIKE '% ') AS padded_id,
    count(*) FILTER (date > landed_at::DATE) AS future_date,
    count(*) FILTER (date <= DATE '2024-04-01') AS before_floor
FROM logs GROUP BY ALL"""

INACTIVE_ADVERTISER_TRAFFIC = f"""{WITH_EVENTS},
matches AS (
    SELECT {_FOLDED} AS folded, min(advertiser_id) AS near_match FROM advertiser_ids GROUP BY 1)
SELECT advertiser_id, count(*) FILTER (feed = 'ads_views') AS ad_events,
    count(*) FILTER (feed = 'product_views') AS views,
    min(date) AS first_date, max(date) AS last_date, min(near_match) AS near_match
FROM logs LEFT JOIN matches ON folded = {_FOLDED}
WHERE advertiser_id <> '' AND advertiser_id NOT IN (FROM active) GROUP BY advertiser_id"""

LATE_EVENT_LOSS = f"""{WITH_EVENTS},
delays AS (
    SELECT *, CASE WHEN landed_at > {DEADLINE}
        THEN (epoch_us(landed_at) - epoch_us({DEADLINE})) // 60000000 END AS delay
    FROM active_events)
SELECT feed, date, count(*) AS events, count(delay) AS late_events,
    count(delay) / count(*) AS late_share,
    count(DISTINCT advertiser_id) FILTER (delay IS NOT NULL) AS late_advertisers,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_late_minutes,
    max(delay) AS max_late_minutes
FROM delays GROUP BY feed, date"""

PRODUCT_FUNNEL = f"""{WITH_EVENTS},
products AS (
    SELECT advertiser_id, product_id, {_TRAFFIC_COUNTS}, count(*) AS events,
        min(date) AS first_date, max(date) AS last_date
    FROM active_events GROUP BY ALL)
SELECT advertiser_id, product_id, impression, click, views, {ctr_sql()} AS ctr,
    views / nullif(sum(views) OVER (PARTITION BY advertiser_id), 0) AS view_share,
    CASE views WHEN 0 THEN 'ads' WHEN events THEN 'views' ELSE 'both' END AS seen_in,
    first_date, last_date
FROM products"""

TRAFFIC_ROLLUP = f"""{WITH_EVENTS},
groups AS (
    SELECT advertiser_id, week_start, {_TRAFFIC_COUNTS},
        count(DISTINCT (advertiser_id, product_id)) AS products
    FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM active_events)
    GROUP BY CUBE (advertiser_id, week_start) HAVING count(*) > 0)
SELECT CASE WHEN advertiser_id IS NULL AND week_start IS NULL THEN 'total'
            WHEN advertiser_id IS NULL THEN 'week'
            WHEN week_start IS NULL THEN 'advertiser' ELSE 'advertiser_week' END AS level,
    advertiser_id, week_start, impression, click, views, products, {ctr_sql()} AS ctr
FROM groups"""

CLICK_ANOMALY_DAYS = f"""{WITH_EVENTS},
days AS (SELECT date, advertiser_id, {TYPE_COUNTS} FROM active_ads GROUP BY ALL),
predicted AS (
    SELECT d.date, d.advertiser_id, d.click, d.impression,
        d.impression * (sum(e.click) + 1) / sum(e.impression) AS expected
    FROM days d JOIN days e
        ON e.advertiser_id = d.advertiser_id AND e.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY 1, 2, 3, 4 HAVING sum(e.impression) > 0)
SELECT *, (click - expected) / sqrt(expected + 1) AS z,
    CASE WHEN z > 3.09 THEN 'high' WHEN z < -3.09 THEN 'low' ELSE 'normal' END AS flag
FROM predicted"""

_TRAILING_EVENTS = """(
    SELECT d.date, advertiser_id, product_id, type
    FROM (SELECT DISTINCT date, advertiser_id FROM active_ads) d
    JOIN active_ads e USING (advertiser_id) WHERE e.date BETWEEN d.date - 6 AND d.date)"""

TRAILING_WEEK_TOP_CTR = f"""{WITH_EVENTS}
SELECT date, advertiser_id, {row_number_sql("date, advertiser_id", "ctr")} AS rank,
    product_id, click, impression, ctr
FROM ({ctr_scores_sql(_TRAILING_EVENTS)}) QUALIFY rank <= 20"""

DECAYED_TOP_PRODUCT = f"""{WITH_EVENTS},
scores AS (
    SELECT advertiser_id, product_id, count(*) AS views,
        sum(pow(0.5, (DATE '2024-05-30' - date) // 3)) AS score
    FROM active_views WHERE DATE '2024-05-30' - date BETWEEN 0 AND 27 GROUP BY ALL)
SELECT advertiser_id, {row_number_sql("advertiser_id", "score")} AS rank, product_id, views, score
FROM scores QUALIFY rank <= 20"""

CONFIDENT_TOP_CTR = f"""{WITH_EVENTS},
counts AS (SELECT advertiser_id, product_id, {TYPE_COUNTS} FROM active_ads GROUP BY ALL),
scores AS (
    SELECT *, greatest(click, impression)::DOUBLE AS n, click / n AS p, 1.96::DOUBLE AS z,
        CASE WHEN click = 0 THEN 0 ELSE
            (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
            / (1 + z * z / n)
        END AS score
    FROM counts WHERE click + impression > 0)
SELECT advertiser_id, {row_number_sql("advertiser_id", "score")} AS rank,
    product_id, click, impression, score
FROM scores QUALIFY rank <= 20"""

TRENDING_PRODUCTS = f"""{WITH_EVENTS},
days AS ({view_scores_sql("active_views")}),
compared AS (
    SELECT d.date, d.advertiser_id, d.product_id, d.count AS views,
        coalesce(sum(e.count), 0)::BIGINT AS prior_views
    FROM days d LEFT JOIN days e ON e.advertiser_id = d.advertiser_id
        AND e.product_id = d.product_id AND e.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY 1, 2, 3, 4),
lifted AS (SELECT *, (7 * views + 7) / (prior_views + 7) AS lift FROM compared)
SELECT date, advertiser_id, {row_number_sql("date, advertiser_id", "lift")} AS rank,
    product_id, views, prior_views, lift
FROM lifted WHERE views >= 3 AND lift > 1 QUALIFY rank <= 20"""

BLENDED_RECOMMENDATIONS = f"""{_WITH_LISTS},
merged AS (
    SELECT date, advertiser_id, product_id, sum(21 - place)::INT AS points,
        min(place) FILTER (model = 'top_ctr') AS ctr_rank,
        min(place) FILTER (model = 'top_product') AS view_rank
    FROM lists GROUP BY ALL)
SELECT date, advertiser_id, {row_number_sql("date, advertiser_id", "points")} AS rank,
    product_id, points, ctr_rank, view_rank
FROM merged QUALIFY rank <= 20"""

MODEL_BACKTEST = f"""{_WITH_LISTS},
packed AS (SELECT model, date, advertiser_id, list(product_id) AS products FROM lists GROUP BY ALL)
SELECT model, j.advertiser_id, count(DISTINCT j.date) AS lists,
    count(*) FILTER (type = 'click') AS click_total,
    count(*) FILTER (type = 'click' AND list_contains(products, product_id)) AS click_hits,
    count(*) FILTER (feed = 'product_views') AS view_total,
    count(*) FILTER (feed = 'product_views' AND list_contains(products, product_id)) AS view_hits,
    click_hits / nullif(click_total, 0) AS click_recall,
    view_hits / nullif(view_total, 0) AS view_recall
FROM packed j LEFT JOIN active_events e ON e.advertiser_id = j.advertiser_id AND e.date = j.date + 1
GROUP BY model, j.advertiser_id"""

LIST_CHURN = f"""{_WITH_LISTS},
sizes AS (SELECT model, date, advertiser_id, count(*) AS size FROM lists GROUP BY ALL),
common AS (
    SELECT model, a.date, advertiser_id, count(*) AS n, avg(abs(a.place - b.place)) AS mean_shift
    FROM lists a JOIN lists b USING (model, advertiser_id, product_id)
    WHERE b.date = a.date - 1 GROUP BY ALL),
earlier AS (SELECT model, date + 1 AS date, advertiser_id, size AS earlier_size FROM sizes)
SELECT model, date, advertiser_id, coalesce(n, 0)::INT AS kept, (size - kept)::INT AS entered,
    (earlier_size - kept)::INT AS dropped, kept / (kept + entered + dropped) AS jaccard, mean_shift
FROM sizes JOIN earlier USING (model, date, advertiser_id)
LEFT JOIN common USING (model, date, advertiser_id)"""

OVERLAP_BY_DEPTH = f"""{_WITH_LISTS},
heads AS (
    SELECT date, advertiser_id, depth::INT AS depth, count(*) - count(DISTINCT product_id) AS n
    FROM lists JOIN range(1, 21) AS depths(depth) ON place <= depth GROUP BY 1, 2, 3)
SELECT date, depth, count(*) AS advertisers, sum(n)::BIGINT AS shared,
    count(*) FILTER (n = 0) AS without_overlap, shared / (depth * advertisers) AS mean_share
FROM heads GROUP BY date, depth"""

MODEL_RANK_CORRELATION = f"""{WITH_EVENTS},
counts AS (SELECT advertiser_id, product_id, {_TRAFFIC_COUNTS} FROM active_events GROUP BY ALL),
rated AS (SELECT *, click / impression AS ctr FROM counts WHERE impression > 0 AND views > 0),
ranked AS (
    SELECT advertiser_id,
        rank() OVER (PARTITION BY advertiser_id ORDER BY ctr)
            + (count(*) OVER (PARTITION BY advertiser_id, ctr) - 1) / 2 AS x,
        rank() OVER (PARTITION BY advertiser_id ORDER BY views)
            + (count(*) OVER (PARTITION BY advertiser_id, views) - 1) / 2 AS y
    FROM rated)
SELECT advertiser_id, count(*) AS products,
    CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
         WHEN abs(corr(x, y)) <= 1e-12 THEN 0 ELSE corr(x, y) END AS rho
FROM ranked GROUP BY advertiser_id"""

CUT_TIE_REPORT = f"""{_WITH_LISTS},
cuts AS (SELECT model, date, advertiser_id, score AS cut_score FROM candidates WHERE place = 20)
SELECT model, date, advertiser_id, count(*) AS candidates, cut_score,
    count(*) FILTER (score IS NOT DISTINCT FROM cut_score) AS tied,
    (count(*) FILTER (score IS NOT DISTINCT FROM cut_score AND place <= 20))::INT AS tied_kept
FROM candidates JOIN cuts USING (model, date, advertiser_id)
GROUP BY model, date, advertiser_id, cut_score HAVING count(*) > 20"""

CATALOG_COVERAGE = f"""{_WITH_LISTS},
exposures AS (
    SELECT model, advertiser_id, product_id, count(place) AS exposure
    FROM (SELECT DISTINCT advertiser_id, product_id FROM active_events)
    JOIN (SELECT DISTINCT model, advertiser_id FROM lists) USING (advertiser_id)
    LEFT JOIN lists USING (model, advertiser_id, product_id) GROUP BY ALL),
levels AS (SELECT model, advertiser_id, exposure, count(*) AS n FROM exposures GROUP BY ALL),
gaps AS (
    SELECT model, advertiser_id, sum(a.n * b.n * abs(a.exposure - b.exposure)) / 2 AS differences
    FROM levels a JOIN levels b USING (model, advertiser_id) GROUP BY ALL)
SELECT model, advertiser_id, count(*) AS catalog_size,
    count(*) FILTER (exposure > 0) AS recommended, recommended / catalog_size AS coverage,
    min(differences) / (catalog_size * sum(exposure)) AS gini
FROM exposures JOIN gaps USING (model, advertiser_id) GROUP BY model, advertiser_id"""
