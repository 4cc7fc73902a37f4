-- productivity_cogroup_ratio: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, stream, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf,
           regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0, regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(string_split(value, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM work_lines),
w AS (SELECT seq, arrived, stream, f0 AS employee, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS amount FROM p WHERE nf >= 2 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT employee, window_start, window_start + INTERVAL 30 SECOND AS window_end, hours, produced, CASE WHEN hours = 0 THEN produced * 'Infinity'::DOUBLE ELSE produced / hours END AS ratio FROM (
  SELECT employee, make_timestamp((epoch_us(arrived)) // 30000000 * 30000000) AS window_start,
         sum(CASE WHEN stream = 'hours' THEN amount ELSE 0.0 END) AS hours,
         sum(CASE WHEN stream = 'produced' THEN amount ELSE 0.0 END) AS produced FROM w GROUP BY ALL)
