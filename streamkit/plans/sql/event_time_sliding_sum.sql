-- event_time_sliding_sum: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM count_lines),
t AS (SELECT seq, f0 AS course, TRY_CAST(f1 AS INTEGER) AS n, TRY_CAST(f2 AS BIGINT) AS ms,
             coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false) AS valid FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false)),
w AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             ms - (((ms % 10000) + 10000) % 10000) AS ws FROM t),
f AS (SELECT *, coalesce(ms < wm, false) AS out_of_order,
             coalesce(valid AND ws + 9999 <= wm, false) AS late FROM w),
x AS (SELECT course, n, ms, wm, ms - (((ms % 10000) + 10000) % 10000) - k * 10000 AS s FROM f, range(3) r(k) WHERE valid)
SELECT course, epoch_ms(s) AS window_start, epoch_ms(s + 30000) AS window_end, CAST(sum(n) AS BIGINT) AS total
FROM x WHERE wm IS NULL OR s + 29999 > wm GROUP BY course, s
