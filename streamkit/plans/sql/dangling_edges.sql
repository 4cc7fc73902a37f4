-- dangling_edges: expected result in DuckDB SQL over the feed tables.
WITH v AS (SELECT TRY_CAST(string_split(value, '|')[1] AS BIGINT) AS id, string_split(value, '|')[2] AS name,
       TRY_CAST(string_split(value, '|')[3] AS INTEGER) AS weight FROM vertex_lines
WHERE len(string_split(value, '|')) >= 3
  AND regexp_full_match(string_split(value, '|')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, '|')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, '|')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, '|')[3] AS INTEGER) IS NOT NULL), e AS (SELECT TRY_CAST(string_split(value, ',')[1] AS BIGINT) AS src, TRY_CAST(string_split(value, ',')[2] AS BIGINT) AS dst,
       TRY_CAST(string_split(value, ',')[3] AS INTEGER) AS weight FROM edge_lines
WHERE len(string_split(value, ',')) >= 3
  AND regexp_full_match(string_split(value, ',')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[2], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL), ids AS (SELECT DISTINCT id FROM v)
SELECT src, dst, weight, CASE WHEN src NOT IN (SELECT id FROM ids) AND dst NOT IN (SELECT id FROM ids) THEN 'both'
                              WHEN src NOT IN (SELECT id FROM ids) THEN 'src' ELSE 'dst' END AS missing
FROM e WHERE src NOT IN (SELECT id FROM ids) OR dst NOT IN (SELECT id FROM ids)
