-- speciality_extraction: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf, regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS handle,
                  regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS specialities FROM speciality_lines)
SELECT seq, handle, specialities FROM p WHERE nf >= 2
