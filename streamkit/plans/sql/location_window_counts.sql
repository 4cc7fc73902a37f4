-- location_window_counts: expected result in DuckDB SQL over the feed tables.
WITH d AS (SELECT seq, arrived, value FROM messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
l AS (SELECT seq, arrived, coalesce(json_extract_string(value, '$.user.location'), 'unknown') AS location FROM d)
SELECT location, make_timestamp((epoch_us(arrived)) // 10000000 * 10000000) AS window_start, make_timestamp((epoch_us(arrived)) // 10000000 * 10000000) + INTERVAL 10 SECOND AS window_end,
       count(*) AS posts FROM l GROUP BY ALL
