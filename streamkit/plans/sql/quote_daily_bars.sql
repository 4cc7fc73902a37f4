-- quote_daily_bars: expected result in DuckDB SQL over the feed tables.
WITH ok AS (SELECT * FROM quote_polls WHERE price IS NOT NULL AND prev_close IS NOT NULL),
q AS (SELECT symbol, poll_no, arg_min(price, poll_id) AS price, arg_min(prev_close, poll_id) AS prev_close,
             arg_min(polled, poll_id) AS polled FROM ok GROUP BY symbol, poll_no),
d AS (SELECT symbol, CAST(polled AS DATE) AS day, count(*) AS polls, arg_min(price, (polled, poll_no)) AS open,
             max(price) AS high, min(price) AS low, arg_max(price, (polled, poll_no)) AS close,
             arg_max(prev_close, (polled, poll_no)) AS prev_close FROM q GROUP BY ALL)
SELECT *, (close - prev_close) / prev_close AS change FROM d
