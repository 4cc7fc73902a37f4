-- ingest_lap_lines: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, value, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS nf, string_split(value, ' ')[1] AS f0,
                  regexp_replace(string_split(value, ' ')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1 FROM lap_lines),
l AS (SELECT seq, f0 AS runner, TRY_CAST(regexp_replace(f1, '[fFdD]$', '') AS DOUBLE) AS minutes FROM p WHERE nf = 2 AND coalesce(regexp_full_match(f1, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false))
SELECT seq, runner, minutes FROM l
