-- word_tokens_rolling_files: expected result in DuckDB SQL over the feed tables.
WITH t AS (SELECT seq, list_transform(list_filter(list_transform(string_split(value, ' '), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> ''),
                      lambda x: regexp_replace(lower(x), '[^A-Za-z0-9]', '', 'g')) AS tokens FROM text_lines)
SELECT array_to_string(list_transform(tokens, lambda x: '(' || x || ',1)'), ', ') AS rendered FROM t
