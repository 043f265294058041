"""Tests for fitted models, using brute-force references or accuracy on held-out days."""

import json
import math
from collections import Counter, defaultdict
from itertools import product as all_combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adrank.learning import clicks, forecast, prior, queries, segments
from adrank.operators.sql import WITH_EVENTS, WITH_STORED
from adrank.sources.tables import Tables
from tests.support import (
    make_active_df,
    ad,
    make_ads_df,
    assert_same_rows,
    index_by_key,
    data_dir,
    may_date,
    run_sql,
    view,
    make_views_df,
)

CUTOFF = may_date(24)

TRIALS = """count(*) FILTER (type = 'click'), count(*)
    FROM ads WHERE type IN ('click', 'impression') GROUP BY ALL"""
DAILY_TRIALS = f"{WITH_EVENTS} SELECT date, advertiser_id, product_id, {TRIALS}"
PRODUCT_TRIALS = f"{WITH_EVENTS} SELECT advertiser_id, product_id, {TRIALS}"


def consensus_from_pairs(input_dir, iterations):
    lists = defaultdict(lambda: defaultdict(dict))
    scores_sql = f"""{WITH_STORED}
        SELECT advertiser_id, model, date, product_id, max(score) FROM scored GROUP BY ALL"""
    for advertiser, model, day, product, score in run_sql(input_dir, scores_sql)[1]:
        lists[advertiser][model, day][product] = (score is not None, score or 0)
    for advertiser, advertiser_lists in lists.items():
        list_counts = Counter(
            product for scores in advertiser_lists.values() for product in scores
        )
        product_index, num_products = {
            product: index for index, product in enumerate(list_counts)
        }, len(list_counts)
        weights = np.zeros((num_products, num_products))
        for scores in advertiser_lists.values():
            for src, dst in all_combinations(scores, scores):
                weights[product_index[src], product_index[dst]] += (
                    scores[dst] > scores[src]
                )
        weights[weights.sum(axis=1) == 0] = 1
        pagerank = np.full(num_products, 1 / num_products)
        for _ in range(iterations):
            pagerank = 0.15 / num_products + 0.85 * pagerank @ (
                weights / weights.sum(axis=1, keepdims=True)
            )
        yield from (
            (advertiser, p, list_counts[p], float(pagerank[product_index[p]]))
            for p in list_counts
        )


def beta_binomial_likelihood(counts, a, b):
    def log_beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    terms = (
        n * (log_beta(c + a, t - c + b) - log_beta(a, b))
        for (c, t), n in counts.items()
    )
    return math.fsum(terms)


def assert_maximum_likelihood(counts, a, b):
    assert 0.01 <= min(a, b) and max(a, b) <= 10_000
    factors = (0.999, 1, 1.001)
    neighbors = [
        (a * a_factor, b * b_factor)
        for a_factor, b_factor in all_combinations(factors, factors)
    ]
    grid = all_combinations(np.geomspace(0.01, 10_000, 25), repeat=2)
    candidates = [np.clip(params, 0.01, 10_000) for params in [*neighbors, *grid]]
    best_log_likelihood = max(
        beta_binomial_likelihood(counts, *params) for params in candidates
    )
    assert beta_binomial_likelihood(counts, a, b) >= best_log_likelihood - 1e-7


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param({(0, 5): 10, (0, 90): 3}, id="no clicks"),
        pytest.param({(5, 5): 10, (2, 2): 3}, id="only clicks"),
        pytest.param({(2, 100): 50}, id="all alike"),
        pytest.param({(98, 100): 50}, id="all alike and high"),
        pytest.param({(0, 40): 30, (40, 40): 3}, id="all or nothing"),
        pytest.param({(0, 1): 90, (1, 1): 10}, id="single trials"),
        pytest.param({(10**7, 10**9): 1, (0, 3): 100, (1, 4): 7}, id="one giant"),
    ],
)
def test_prior_fit_on_extreme_counts(spark, counts):
    products = spark.createDataFrame(
        list(Counter(counts).elements()), "click long, trials long"
    )
    assert_maximum_likelihood(counts, *prior.fit_beta_prior(products))


def beta_cdf(x, a, b):
    """Return the beta CDF for integer a and b, as P(at least a successes in a + b - 1 trials)."""
    n = a + b - 1

    def log_pmf(k):
        log_binom_coeff = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        )
        return log_binom_coeff + k * math.log(x) + (n - k) * math.log1p(-x)

    return 1 - sum(math.exp(log_pmf(k)) for k in range(a))


def optimal_clustering_cost(points, num_clusters):
    """Return the minimum within-cluster sum of squares over all cluster assignments."""
    labels = np.array(list(all_combinations(range(num_clusters), repeat=len(points))))
    membership = labels[:, None, :] == np.arange(num_clusters)[None, :, None]
    explained = ((membership @ points) ** 2).sum(axis=2) / np.maximum(
        membership.sum(axis=2), 1
    )
    return (points**2).sum() - explained.sum(axis=1).max()


def test_segments_with_fewer_profiles_than_segments(spark):
    ads = (
        ad("p", advertiser="A")
        + ad("p", advertiser="B", times=3)
        + ad("p", "x", may_date(2), "C")
    )
    active = make_active_df(spark, "A", "B", "C")
    rows = index_by_key(
        segments.segment_advertisers(make_ads_df(spark, ads), active).collect(), 1
    )
    assert rows[("A",)][1] == rows[("B",)][1] != rows[("C",)][1]
    assert {row[2] for row in rows.values()} == {0.0}
    assert segments.segment_advertisers(make_ads_df(spark, []), active).collect() == []


def test_click_model_trains_on_all_clicks_in_sparse_data(spark, tmp_path):
    tables = Tables(spark, data_dir("sf0.001"))
    clicks.fit_click_model(tables.ads, tables.views, CUTOFF, str(tmp_path))
    assert len(json.loads((tmp_path / "model.json").read_text())["coefficients"]) == 5
    examples, _ = clicks.HistoricalFeatures.before(
        CUTOFF, tables.ads, tables.views
    ).stage(training=True)
    last_week_clicks = [
        row[3]
        for row in run_sql(tables.folder, DAILY_TRIALS)[1]
        if may_date(17) <= row[0] < CUTOFF
    ]
    assert examples.agg(F.sum("next_clicks")).first()[0] == sum(last_week_clicks)


def test_click_model_logs_fallback_when_training_data_has_no_clicks(
    spark, tmp_path, caplog
):
    ads = make_ads_df(spark, ad("p", day=may_date(1)) + ad("p", day=may_date(20)))
    clicks.fit_click_model(ads, make_views_df(spark, []), CUTOFF, str(tmp_path))
    assert "the first guess stands" in caplog.text


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_three_week_mean_baseline(spark, scale):
    rows = queries.view_forecast(spark, data_dir(scale)).collect()
    expected_sql = f"""{WITH_EVENTS}
        SELECT advertiser_id, day, count(*) FILTER (date = day),
            count(*) FILTER (date BETWEEN DATE '2024-05-03' AND DATE '2024-05-23') / 21
        FROM (SELECT *, DATE '2024-05-24' + step::INT AS day FROM active_views, range(7) w(step))
        GROUP BY 1, 2 HAVING min(date) < DATE '2024-05-24'"""
    assert_same_rows(
        [row[:4] for row in rows], run_sql(data_dir(scale), expected_sql)[1]
    )
    assert all(0 <= row.forecast < math.inf for row in rows)

    def total_absolute_error(col_name):
        return sum(abs(row[col_name] - row.actual_views) for row in rows)

    assert total_absolute_error("forecast") <= 0.9 * total_absolute_error("baseline")


def test_forecast_captures_weekly_seasonality_despite_missing_days(spark):
    days = [may_date(day) for day in range(3, 24) if day not in (17, 18, 19)]
    daily_views = {day: 300 if day.weekday() == 5 else 100 for day in days}
    events = [
        row for day, count in daily_views.items() for row in view("p", day, times=count)
    ]
    events += view("p", may_date(1), "DORMANT") + view("p", may_date(25), "NEW")
    active = make_active_df(spark, "A", "DORMANT", "NEW")
    rows = index_by_key(
        forecast.forecast_views(make_views_df(spark, events), active, CUTOFF).collect(),
        2,
    )
    assert {advertiser for advertiser, _ in rows} == {"A", "DORMANT"}
    assert rows["A", may_date(24)][2] == pytest.approx(100, rel=0.02)
    assert rows["A", may_date(25)][2] == pytest.approx(300, rel=0.02)
    assert rows["DORMANT", may_date(25)] == (0, 0.0, 0.0)


def test_future_events_do_not_leak_into_predictions(spark, tmp_path):
    tables = Tables(spark, data_dir("sf0.01"))

    def generate_predictions(name, event_filter):
        ads = tables.ads.filter(event_filter)
        views = tables.views.filter(event_filter)
        path = str(tmp_path / name)
        clicks.fit_click_model(ads, views, CUTOFF, path)
        yield clicks.score_trials(tables.ads, path)
        yield clicks.rank_by_predicted_clicks(ads, views, tables.active, CUTOFF)
        yield forecast.forecast_views(views, tables.active, CUTOFF).drop("actual_views")

    with_future = generate_predictions("all", lit(True))
    past_only = generate_predictions("past", col("date") < CUTOFF)
    for actual, expected in zip(with_future, past_only):
        assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.click_probability_model,
        queries.learned_recommendations,
        queries.view_forecast,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
