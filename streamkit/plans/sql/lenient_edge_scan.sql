-- lenient_edge_scan: expected result in DuckDB SQL over the feed tables.
SELECT TRY_CAST(string_split(value, ',')[1] AS BIGINT) AS src, TRY_CAST(string_split(value, ',')[2] AS BIGINT) AS dst,
       TRY_CAST(string_split(value, ',')[3] AS INTEGER) AS weight FROM edge_lines
WHERE len(string_split(value, ',')) >= 3
  AND regexp_full_match(string_split(value, ',')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[2], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL
