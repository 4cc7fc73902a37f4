-- marker_distinct_words: expected result in DuckDB SQL over the feed tables.
WITH w AS (SELECT seq, channel, lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM text_lines WHERE value IS NOT NULL),
m AS (SELECT *, word = 'print' AS is_marker,
             count(*) FILTER (WHERE word = 'print') OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS segment
      FROM w),
f AS (SELECT segment, word, min(seq) AS first FROM m WHERE NOT is_marker GROUP BY segment, word),
l AS (SELECT segment, list(word ORDER BY first) AS words FROM f GROUP BY segment)
SELECT mk.seq AS marker_seq, coalesce(l.words, []::VARCHAR[]) AS words
FROM (SELECT seq, segment FROM m WHERE is_marker) mk LEFT JOIN l USING (segment)
