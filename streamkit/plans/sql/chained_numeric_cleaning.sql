-- chained_numeric_cleaning: expected result in DuckDB SQL over the feed tables.
SELECT seq, lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS cleaned FROM text_lines WHERE coalesce(regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)'), false) AND length(value) > 3
