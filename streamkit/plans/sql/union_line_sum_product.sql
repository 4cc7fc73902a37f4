-- union_line_sum_product: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, value,
             CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END AS toks
      FROM number_lines),
v AS (SELECT seq, arrived, value, list_transform(toks, lambda t: TRY_CAST(regexp_replace(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)) AS nums FROM p
      WHERE len(toks) > 0 AND list_bool_and(list_transform(toks, lambda t: coalesce(regexp_full_match(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false)))),
s AS (SELECT seq, arrived, value, list_reduce(list_prepend(0.0::DOUBLE, nums), lambda a, b: a + b) AS sum,
             list_reduce(list_prepend(1.0::DOUBLE, nums), lambda a, b: a * b) AS product FROM v)
SELECT seq, value AS line, 'Sum' AS op, sum AS result FROM s
UNION ALL SELECT seq, value AS line, 'Product' AS op, product AS result FROM s
