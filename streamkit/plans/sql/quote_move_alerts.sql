-- quote_move_alerts: expected result in DuckDB SQL over the feed tables.
WITH ok AS (SELECT * FROM quote_polls WHERE price IS NOT NULL AND prev_close IS NOT NULL),
q AS (SELECT symbol, poll_no, arg_min({'price': price, 'close': prev_close, 'polled': polled}, poll_id) AS p
      FROM ok GROUP BY symbol, poll_no),
m AS (SELECT symbol, poll_no, p.polled AS polled, p.price AS price, (p.price - p.close) / p.close AS move FROM q),
s AS (SELECT *, CASE WHEN isnan(move) THEN NULL WHEN move >= 0.05 THEN 'up' WHEN move <= -0.05 THEN 'down' END AS side FROM m),
b AS (SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY poll_no) AS before FROM s)
SELECT symbol, poll_no, polled, side, price, move FROM b WHERE side IS NOT NULL AND side IS DISTINCT FROM before
