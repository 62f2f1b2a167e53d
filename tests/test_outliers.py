import numpy as np

from strikesieve.analytics.volume import clip_price_outliers
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_masked_outliers_are_removed_iteratively(spark):
    prices = np.exp([0.0] * 20 + [600 / 2.2**step for step in range(32)])
    inlier_positions, expected = np.arange(len(prices)), []
    for round_no in range(1, len(prices)):
        log_prices = np.log(prices[inlier_positions])
        is_outlier = np.abs(log_prices - log_prices.mean()) > 3.5 * log_prices.std()
        expected += [
            (int(position), round_no) for position in inlier_positions[is_outlier]
        ]
        inlier_positions = inlier_positions[~is_outlier]
    assert max(round_no for _, round_no in expected) >= 30

    rows = [(position, "A", price) for position, price in enumerate(prices.tolist())]
    outliers_df = clip_price_outliers(
        make_df(spark, "src_pos bigint, symbol string, price double", rows)
    )
    assert_same_rows(outliers_df.select("src_pos", "round_no"), expected)
