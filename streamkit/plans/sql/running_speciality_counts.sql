-- running_speciality_counts: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf, regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS handle,
                  regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS specialities FROM speciality_lines),
t AS (SELECT seq, arrived, handle, specialities FROM p WHERE nf >= 2),
i AS (SELECT seq, arrived, handle,
             CASE WHEN specialities = '' THEN [''] ELSE string_split(rtrim(specialities, chr(9)), chr(9)) END AS items
      FROM t),
e AS (SELECT seq, arrived, handle, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
             regexp_replace(unnest(items), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item FROM i)
SELECT seq, pos, item, count(*) OVER (PARTITION BY item ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count FROM e
