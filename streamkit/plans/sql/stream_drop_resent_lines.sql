-- stream_drop_resent_lines: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2 FROM count_lines),
t AS (SELECT *, nf >= 3 AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false) AS timed FROM p),
b AS (SELECT *, lag(arrived) OVER (PARTITION BY value ORDER BY seq) AS before FROM t)
SELECT seq, arrived, value FROM b WHERE NOT (timed AND before IS NOT NULL AND arrived - before <= INTERVAL 1 HOUR)
