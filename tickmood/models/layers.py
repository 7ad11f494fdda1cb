"""Model layers over one set of staged data, sharing series plans across all views and marts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tickmood.models.marts import tick_signals
from tickmood.models.rolling import price_layer, sentiment_layer
from tickmood.operators.series import Series
from tickmood.settings import DEFAULTS, Settings
from tickmood.threads import run_concurrently

STAGED_PRICES = "stg_market_prices"
STAGED_SENTIMENT = "stg_sentiment"
ROLLING_PRICES = "int_volatility"
ROLLING_SENTIMENT = "int_sentiment_scores"


@dataclass(frozen=True)
class Layers:
    """Staged ticks and posts, and the layers derived from them."""

    ticks: DataFrame
    posts: DataFrame
    settings: Settings = DEFAULTS

    def signals(self) -> DataFrame:
        """Return every tick with the measures for both fact marts."""
        return tick_signals(self.ticks, self.posts, self.settings, *self._series)

    def views(self) -> dict[str, DataFrame]:
        """Return the staging and rolling layers, keyed by view name."""
        tick_series, post_series = self._series
        return {
            STAGED_PRICES: self.ticks,
            STAGED_SENTIMENT: self.posts,
            ROLLING_PRICES: price_layer(self.ticks, self.settings, tick_series),
            ROLLING_SENTIMENT: sentiment_layer(self.posts, self.settings, post_series),
        }

    def register_views(self) -> None:
        """Register the staging and rolling layers as temporary views."""
        for name, view in self.views().items():
            view.createOrReplaceTempView(name)

    @cached_property
    def _series(self) -> list[Series]:
        return run_concurrently(
            self.ticks.sparkSession,
            lambda: Series.plan(self.ticks, before=self.settings.lookback),
            lambda: Series.plan(self.posts, before=self.settings.lookback, after=1),
        )
