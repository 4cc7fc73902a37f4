-- ingest_signup_lines: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM signup_lines),
s AS (SELECT seq, f0 AS course, f1 AS country, TRY_CAST(f2 AS INTEGER) AS n FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS INTEGER) IS NOT NULL, false))
SELECT seq, course, country, n FROM s
