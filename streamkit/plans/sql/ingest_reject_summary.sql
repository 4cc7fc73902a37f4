-- ingest_reject_summary: expected result in DuckDB SQL over the feed tables.
SELECT 'count_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM count_lines)
SELECT seq, f0 AS course, TRY_CAST(f1 AS INTEGER) AS n, epoch_ms(TRY_CAST(f2 AS BIGINT)) AS event_time
FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false) AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false))) AS valid_lines, (SELECT count(*) FROM count_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM count_lines)
SELECT seq, f0 AS course, TRY_CAST(f1 AS INTEGER) AS n, epoch_ms(TRY_CAST(f2 AS BIGINT)) AS event_time
FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false) AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false))) AS quarantined_lines
UNION ALL
SELECT 'signup_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM signup_lines),
s AS (SELECT seq, f0 AS course, f1 AS country, TRY_CAST(f2 AS INTEGER) AS n FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS INTEGER) IS NOT NULL, false))
SELECT seq, course, country, n FROM s)) AS valid_lines, (SELECT count(*) FROM signup_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM signup_lines),
s AS (SELECT seq, f0 AS course, f1 AS country, TRY_CAST(f2 AS INTEGER) AS n FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS INTEGER) IS NOT NULL, false))
SELECT seq, course, country, n FROM s)) AS quarantined_lines
UNION ALL
SELECT 'course_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM course_lines),
c AS (SELECT seq, f0 AS course, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS length, f2 AS area FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, course, length, area FROM c)) AS valid_lines, (SELECT count(*) FROM course_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM course_lines),
c AS (SELECT seq, f0 AS course, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS length, f2 AS area FROM p WHERE nf >= 3 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, course, length, area FROM c)) AS quarantined_lines
UNION ALL
SELECT 'work_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, arrived, stream, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM work_lines),
w AS (SELECT seq, arrived, stream, f0 AS employee, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS amount FROM p WHERE nf >= 2 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, stream, employee, amount FROM w)) AS valid_lines, (SELECT count(*) FROM work_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, arrived, stream, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM work_lines),
w AS (SELECT seq, arrived, stream, f0 AS employee, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS amount FROM p WHERE nf >= 2 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, stream, employee, amount FROM w)) AS quarantined_lines
UNION ALL
SELECT 'lap_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS nf, string_split(value, ' ')[1] AS f0,
                  regexp_replace(string_split(value, ' ')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1 FROM lap_lines),
l AS (SELECT seq, f0 AS runner, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS minutes FROM p WHERE nf = 2 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, runner, minutes FROM l)) AS valid_lines, (SELECT count(*) FROM lap_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS nf, string_split(value, ' ')[1] AS f0,
                  regexp_replace(string_split(value, ' ')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1 FROM lap_lines),
l AS (SELECT seq, f0 AS runner, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS minutes FROM p WHERE nf = 2 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, runner, minutes FROM l)) AS quarantined_lines
UNION ALL
SELECT 'vertex_lines' AS feed, (SELECT count(*) FROM (SELECT TRY_CAST(string_split(value, '|')[1] AS BIGINT) AS id, string_split(value, '|')[2] AS name,
       TRY_CAST(string_split(value, '|')[3] AS INTEGER) AS weight FROM vertex_lines
WHERE len(string_split(value, '|')) >= 3
  AND regexp_full_match(string_split(value, '|')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, '|')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, '|')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, '|')[3] AS INTEGER) IS NOT NULL)) AS valid_lines, (SELECT count(*) FROM vertex_lines) - (SELECT count(*) FROM (SELECT TRY_CAST(string_split(value, '|')[1] AS BIGINT) AS id, string_split(value, '|')[2] AS name,
       TRY_CAST(string_split(value, '|')[3] AS INTEGER) AS weight FROM vertex_lines
WHERE len(string_split(value, '|')) >= 3
  AND regexp_full_match(string_split(value, '|')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, '|')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, '|')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, '|')[3] AS INTEGER) IS NOT NULL)) AS quarantined_lines
UNION ALL
SELECT 'edge_lines' AS feed, (SELECT count(*) FROM (SELECT TRY_CAST(string_split(value, ',')[1] AS BIGINT) AS src, TRY_CAST(string_split(value, ',')[2] AS BIGINT) AS dst,
       TRY_CAST(string_split(value, ',')[3] AS INTEGER) AS weight FROM edge_lines
WHERE len(string_split(value, ',')) >= 3
  AND regexp_full_match(string_split(value, ',')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[2], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL)) AS valid_lines, (SELECT count(*) FROM edge_lines) - (SELECT count(*) FROM (SELECT TRY_CAST(string_split(value, ',')[1] AS BIGINT) AS src, TRY_CAST(string_split(value, ',')[2] AS BIGINT) AS dst,
       TRY_CAST(string_split(value, ',')[3] AS INTEGER) AS weight FROM edge_lines
WHERE len(string_split(value, ',')) >= 3
  AND regexp_full_match(string_split(value, ',')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[2], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL)) AS quarantined_lines
UNION ALL
SELECT 'messages' AS feed, (SELECT count(*) FROM (SELECT seq FROM messages WHERE json_valid(value) AND json_type(value) = 'OBJECT')) AS valid_lines, (SELECT count(*) FROM messages) - (SELECT count(*) FROM (SELECT seq FROM messages WHERE json_valid(value) AND json_type(value) = 'OBJECT')) AS quarantined_lines
UNION ALL
SELECT 'speciality_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf, regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS handle,
                  regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS specialities FROM speciality_lines)
SELECT seq, handle, specialities FROM p WHERE nf >= 2)) AS valid_lines, (SELECT count(*) FROM speciality_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf, regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS handle,
                  regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS specialities FROM speciality_lines)
SELECT seq, handle, specialities FROM p WHERE nf >= 2)) AS quarantined_lines
UNION ALL
SELECT 'number_lines' AS feed, (SELECT count(*) FROM (WITH p AS (SELECT seq, arrived, value,
             CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END AS toks
      FROM number_lines),
v AS (SELECT seq, arrived, value, list_transform(toks, lambda t: TRY_CAST(regexp_replace(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)) AS nums FROM p
      WHERE len(toks) > 0 AND list_bool_and(list_transform(toks, lambda t: coalesce(regexp_full_match(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false)))),
s AS (SELECT seq, arrived, value, list_reduce(list_prepend(0.0::DOUBLE, nums), lambda a, b: a + b) AS sum,
             list_reduce(list_prepend(1.0::DOUBLE, nums), lambda a, b: a * b) AS product FROM v)
SELECT seq, value AS line, 'Sum' AS op, sum AS result FROM s)) AS valid_lines, (SELECT count(*) FROM number_lines) - (SELECT count(*) FROM (WITH p AS (SELECT seq, arrived, value,
             CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END AS toks
      FROM number_lines),
v AS (SELECT seq, arrived, value, list_transform(toks, lambda t: TRY_CAST(regexp_replace(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)) AS nums FROM p
      WHERE len(toks) > 0 AND list_bool_and(list_transform(toks, lambda t: coalesce(regexp_full_match(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false)))),
s AS (SELECT seq, arrived, value, list_reduce(list_prepend(0.0::DOUBLE, nums), lambda a, b: a + b) AS sum,
             list_reduce(list_prepend(1.0::DOUBLE, nums), lambda a, b: a * b) AS product FROM v)
SELECT seq, value AS line, 'Sum' AS op, sum AS result FROM s)) AS quarantined_lines
