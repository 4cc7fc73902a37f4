-- split_route_a_words: expected result in DuckDB SQL over the feed tables.
SELECT seq, value, CASE WHEN starts_with(value, 'a') THEN 'Awords' ELSE 'Others' END AS route FROM text_lines
