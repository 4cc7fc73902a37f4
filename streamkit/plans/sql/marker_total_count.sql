-- marker_total_count: expected result in DuckDB SQL over the feed tables.
WITH w AS (SELECT seq, channel, lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM text_lines WHERE value IS NOT NULL),
m AS (SELECT *, word = 'print' AS is_marker,
             count(*) FILTER (WHERE word = 'print') OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS segment
      FROM w)
SELECT mk.seq AS marker_seq, CAST(coalesce(count(w.seq), 0) AS BIGINT) AS total
FROM (SELECT seq, segment FROM m WHERE is_marker) mk LEFT JOIN (SELECT seq, segment FROM m WHERE NOT is_marker) w USING (segment)
GROUP BY mk.seq
