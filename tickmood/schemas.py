"""Feed, table and column names, and explicit table schemas.

All timestamps are timezone-naive UTC. No job uses schema inference.
"""

PRICE_FEED = "market_prices"
SENTIMENT_FEED = "social_sentiment"
FEEDS = (PRICE_FEED, SENTIMENT_FEED)

RAW_PRICES = "raw_market_prices"
RAW_SENTIMENT = "raw_sentiment"
FEED_MESSAGES = "feed_messages"
PRICE_CSV_LINES = "price_csv_lines"
SENTIMENT_CSV_LINES = "sentiment_csv_lines"
TRACKED_ASSETS = "tracked_assets"
SENTIMENT_LEXICON = "sentiment_lexicon"
SENTIMENT_MODEL = "sentiment_model"

ASSET_DIMENSION = "dim_assets"
PANIC_MART = "fact_market_panic_index"
ANOMALY_MART = "fact_market_anomalies"
MARTS = (ASSET_DIMENSION, PANIC_MART, ANOMALY_MART)

LANDING_TABLES = {PRICE_FEED: RAW_PRICES, SENTIMENT_FEED: RAW_SENTIMENT}
CSV_LINE_TABLES = {PRICE_FEED: PRICE_CSV_LINES, SENTIMENT_FEED: SENTIMENT_CSV_LINES}

# Producer payload fields, in CSV header order.
FEED_FIELDS = {
    PRICE_FEED: {
        "timestamp": "timestamp_ntz",
        "ticker": "string",
        "price": "double",
        "volume": "double",
    },
    SENTIMENT_FEED: {
        "timestamp": "timestamp_ntz",
        "asset_tag": "string",
        "text_payload": "string",
        "sentiment_score": "double",
        "source": "string",
    },
}


def _landing_schema(feed: str) -> str:
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in FEED_FIELDS[feed].items()
    )
    return f"seq bigint, {fields}, landed_at timestamp_ntz"


TABLE_SCHEMAS = {
    RAW_PRICES: _landing_schema(PRICE_FEED),
    RAW_SENTIMENT: _landing_schema(SENTIMENT_FEED),
    FEED_MESSAGES: (
        "topic string, partition_no bigint, msg_offset bigint, "
        "msg_key binary, msg_value binary, broker_time timestamp_ntz"
    ),
    PRICE_CSV_LINES: "file_name string, line_no bigint, line_text string",
    SENTIMENT_CSV_LINES: "file_name string, line_no bigint, line_text string",
    TRACKED_ASSETS: "ticker string, display_name string, keyword string",
    SENTIMENT_LEXICON: "term string, valence double",
    SENTIMENT_MODEL: "file_name string, content binary",
}

MESSAGE_ID = ("topic", "partition_no", "msg_offset")

# Staged column names. SEQ is the tiebreaker for equal timestamps and can be any orderable type.
FEED = "feed"
SEQ = "seq"
TIME = "fact_timestamp"
ASSET = "asset_ticker"
PRICE = "asset_price"
VOLUME = "traded_volume"
TEXT = "raw_text"
SCORE = "simulated_sentiment_score"
SOURCE = "analytics_source"
LANDED = "landed_at"

# Derived column names.
EVENT_DATE = "event_date"
PRIOR_PRICE = "prior_price"
DROP = "price_drop_ratio"
MEAN_PRICE = "rolling_avg_price"
DEVIATION = "rolling_price_volatility"
VOLATILITY = "local_volatility_score"
ANOMALY = "is_structural_anomaly"
ROLLING_SCORE = "rolling_sentiment_score"
SENTIMENT = "social_sentiment_score"
PANIC = "market_panic_index"
