-- iterate_to_multiple_of_four: expected result in DuckDB SQL over the feed tables.
WITH t AS (SELECT seq, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v FROM number_lines),
i AS (SELECT seq, TRY_CAST(v AS INTEGER) AS start FROM t WHERE coalesce(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL, false))
SELECT seq, start, CAST(start AS BIGINT) - ((start % 4) + 4) % 4 AS result, CAST(((start % 4) + 4) % 4 AS INTEGER) AS iterations FROM i
