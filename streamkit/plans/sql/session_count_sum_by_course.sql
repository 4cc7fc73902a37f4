-- session_count_sum_by_course: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM count_lines),
c AS (SELECT seq, arrived, f0 AS course, TRY_CAST(f1 AS INTEGER) AS n FROM p WHERE nf >= 2 AND coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false)),
g AS (SELECT course, n, epoch_us(arrived) AS us,
             CASE WHEN epoch_us(arrived) - lag(epoch_us(arrived)) OVER (PARTITION BY course ORDER BY arrived, seq) <= 3000000 THEN 0 ELSE 1 END AS start
      FROM c),
s AS (SELECT *, sum(start) OVER (PARTITION BY course ORDER BY us, start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT course, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 3000000) AS window_end,
       CAST(sum(n) AS BIGINT) AS total FROM s GROUP BY course, sid
