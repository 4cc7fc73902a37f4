-- count_window_sum_by_course: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM count_lines),
c AS (SELECT seq, arrived, f0 AS course, TRY_CAST(f1 AS INTEGER) AS n FROM p WHERE nf >= 2 AND coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false)),
b AS (SELECT course, n, (row_number() OVER (PARTITION BY course ORDER BY seq) - 1) // 3 AS window_no FROM c)
SELECT course, window_no, CAST(sum(n) AS BIGINT) AS total FROM b GROUP BY course, window_no HAVING count(*) = 3
