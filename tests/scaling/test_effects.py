from adrank.learning.effects import fit_click_rate_effects
from tests.scaling.work import make_impressions, work_done


def test_iteration_does_not_replicate_small_advertiser_factors(
    spark, without_broadcast
):
    with work_done(spark) as metrics:
        assert (
            len(
                fit_click_rate_effects(
                    make_impressions(spark, 1000, 1), iterations=2
                ).collect()
            )
            == 1000
        )
    assert metrics["shuffled"] < 16 * 1000
