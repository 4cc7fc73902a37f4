-- enrolments_with_course_record: expected result in DuckDB SQL over the feed tables.
WITH r AS (SELECT seq, arrived, lower(f0) AS course, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS length, f2 AS area
  FROM (SELECT *, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
       regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2 FROM course_lines) WHERE nf >= 3 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false)),
l AS (SELECT course, arrived, arg_max({'area': area, 'length': length}, seq) AS record FROM r GROUP BY course, arrived),
e AS (SELECT seq, arrived, lower(f0) AS course, CAST(f1 AS INTEGER) AS n
  FROM (SELECT *, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
       regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2 FROM count_lines) WHERE nf >= 2 AND coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false))
SELECT e.seq, e.course, e.n, l.record.area AS area, l.record.length AS length
FROM e ASOF LEFT JOIN l ON e.course = l.course AND e.arrived >= l.arrived
