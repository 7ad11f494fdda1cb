WITH $csv_records
SELECT timestamp, ticker, price, volume FROM csv_prices
