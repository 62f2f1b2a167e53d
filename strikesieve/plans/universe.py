"""The screening universe: unusual option volume observations on liquid, profitable stocks that pass the thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.joins import shuffle_hash_if_fits, skew_aware_join
from strikesieve.plans.fundamentals import load_fundamentals
from strikesieve.settings import Screen
from strikesieve.sources.inputs import Inputs


def passes_price(min_price: float) -> Column:
    return (F.col("price") >= min_price) & ~F.isnan("price")


def passes_volume(volume_above: int) -> Column:
    return F.col("volume") > volume_above


def passes_limits(screen: Screen) -> Column:
    """Return a predicate for the price and volume thresholds. Null and NaN values do not pass."""
    return passes_price(screen.min_price) & passes_volume(screen.volume_above)


def is_profitable() -> Column:
    return F.expr("ebitda > 0 AND NOT isnan(ebitda)")


def select_join_keys(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `symbol` and `extra_cols` for the right side of a join. Duplicate keys are kept and fan out the join."""
    return df.select("symbol", *extra_cols)


def join_on_symbol(
    left_df: DataFrame, right_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join on an exact symbol match, returning the columns of `left_df` plus `extra_cols` from `right_df`.

    `right_df` is expected to have a few rows per symbol, while `left_df` may be arbitrarily skewed.
    """
    return skew_aware_join(
        left_df,
        shuffle_hash_if_fits(select_join_keys(right_df, *extra_cols)),
        ["symbol"],
    ).select(*left_df.columns, *extra_cols)


def count_listings(liquidity_df: DataFrame) -> DataFrame:
    return liquidity_df.groupBy("symbol").agg(F.expr("count(*) AS n_listings"))


def get_eligible_symbols(
    liquidity_df: DataFrame, fundamentals_df: DataFrame
) -> DataFrame:
    """Return the liquid, profitable symbols with `n_listings` and their fundamentals."""
    return count_listings(liquidity_df).join(
        fundamentals_df.filter(is_profitable()), "symbol"
    )


@dataclass(frozen=True)
class Universe:
    """The observations that pass the screen, each repeated once per liquidity listing of its symbol.

    `fundamentals` has one row per symbol and includes `ebitda`. Reports only need `sizes`, which is computed from
    aggregated counts without a row-level join of observations to listings.
    """

    volume: DataFrame
    liquidity: DataFrame
    fundamentals: DataFrame
    screen: Screen

    @classmethod
    def of(
        cls, inputs: Inputs, screen: Screen, fields: Sequence[str] = ("ebitda",)
    ) -> "Universe":
        """Build the universe for a run that reads the cache without refreshing it."""
        return cls(
            inputs.volume,
            inputs.liquidity,
            load_fundamentals(inputs, screen.as_of, fields),
            screen,
        )

    def passing_sightings(self) -> DataFrame:
        return self.volume.filter(passes_limits(self.screen))

    def eligible(self) -> DataFrame:
        return get_eligible_symbols(self.liquidity, self.fundamentals)

    def rows(self) -> DataFrame:
        """Return the universe rows, with the observation columns plus `ebitda`."""
        profitable_df = self.fundamentals.filter(is_profitable()).select(
            "symbol", "ebitda"
        )
        listings_df = skew_aware_join(
            select_join_keys(self.liquidity), profitable_df, ["symbol"]
        )
        return join_on_symbol(self.passing_sightings(), listings_df, "ebitda")

    def sizes(self, *group_cols: Column) -> DataFrame:
        """Return `n_sightings`, `n_listings` and `copies` (the universe row count) by symbol and `group_cols`."""
        observation_counts_df = (
            self.passing_sightings()
            .groupBy("symbol", *group_cols)
            .agg(F.expr("count(*) AS n_sightings"))
        )
        counts_df = observation_counts_df.join(
            self.eligible().select("symbol", "n_listings"), "symbol"
        )
        return counts_df.selectExpr("*", "n_sightings * n_listings AS copies")

    def keep_members(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the symbols in the universe, without duplicating rows."""
        return skew_aware_join(df, self.sizes().select("symbol"), ["symbol"])
