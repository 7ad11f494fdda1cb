WITH $valid_feeds, $signals, $minute_returns,
losses AS (
    SELECT price_drop, greatest(0, -social_sentiment_score) AS intensity,
        ln(asset_price / close_price) AS loss
    FROM signals JOIN closes ON closes.asset_ticker = signals.asset_ticker
        AND closes.minute_start = signals.minute_start + INTERVAL 5 MINUTE
),
-- A weight is the slope on what the other predictor leaves unexplained.
residuals AS (
    SELECT *, price_drop - intensity * regr_slope(price_drop, intensity) OVER () AS own_drop,
        intensity - price_drop * regr_slope(intensity, price_drop) OVER () AS own_intensity
    FROM losses
    QUALIFY var_pop(price_drop) OVER () > 0 AND var_pop(intensity) OVER () > 0
        AND corr(price_drop, intensity) OVER () ** 2 < 1 - 1e-12
),
fit AS (
    SELECT regr_slope(loss, own_drop) AS drop_weight,
        regr_slope(loss, own_intensity) AS intensity_weight,
        avg(loss) - drop_weight * avg(price_drop) - intensity_weight * avg(intensity) AS intercept,
        (drop_weight * covar_pop(loss, price_drop) + intensity_weight * covar_pop(loss, intensity))
            / nullif(var_pop(loss), 0) AS r_squared
    FROM residuals
)
SELECT (SELECT count(*) FROM losses) AS observations, intercept, drop_weight, intensity_weight,
    r_squared
FROM fit
