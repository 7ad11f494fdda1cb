"""Reports over the full history of prices, panic, anomalies and posts."""
