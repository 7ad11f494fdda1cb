WITH $csv_records
SELECT timestamp, asset_tag, text_payload, sentiment_score, source FROM csv_posts
