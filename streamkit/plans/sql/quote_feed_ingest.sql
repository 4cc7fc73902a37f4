-- quote_feed_ingest: expected result in DuckDB SQL over the feed tables.
WITH ok AS (SELECT * FROM quote_polls WHERE price IS NOT NULL AND prev_close IS NOT NULL),
q AS (SELECT symbol, poll_no, arg_min(price, poll_id) AS price, arg_min(prev_close, poll_id) AS prev_close,
             arg_min(polled, poll_id) AS polled FROM ok GROUP BY symbol, poll_no)
SELECT symbol, poll_no, price, prev_close FROM q WHERE poll_no < 100
