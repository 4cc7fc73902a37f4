-- chat_word_totals: expected result in DuckDB SQL over the feed tables.
WITH rows AS (SELECT row_number() OVER () AS line, value FROM text_lines),
pieces AS (SELECT line, regexp_replace(unnest(string_split(value, ' ')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS piece FROM rows),
words AS (SELECT line, regexp_replace(lower(piece), '[^A-Za-z0-9]', '', 'g') AS word FROM pieces WHERE piece <> '')
SELECT word, count(*) AS total, count(DISTINCT line) AS lines FROM words GROUP BY word
