-- course_record_history: expected result in DuckDB SQL over the feed tables.
WITH r AS (SELECT seq, arrived, lower(f0) AS course, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS length, f2 AS area
  FROM (SELECT *, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
       regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2 FROM course_lines) WHERE nf >= 3 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false)),
b AS (SELECT *, lag({'area': area, 'length': length}) OVER (PARTITION BY course ORDER BY seq) AS held FROM r),
v AS (SELECT *, sum(CASE WHEN held IS NOT NULL AND held.area = area AND held.length = length THEN 0 ELSE 1 END)
  OVER (PARTITION BY course ORDER BY seq) AS version FROM b),
g AS (SELECT course, CAST(version AS BIGINT) AS version, any_value(area) AS area, any_value(length) AS length,
  arg_min(arrived, seq) AS valid_from, count(*) AS records FROM v GROUP BY course, version)
SELECT course, version, area, length, valid_from,
       lead(valid_from) OVER (PARTITION BY course ORDER BY version) AS valid_to, records FROM g
