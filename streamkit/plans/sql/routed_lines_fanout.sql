-- routed_lines_fanout: expected result in DuckDB SQL over the feed tables.
SELECT 'log' AS sink, seq, value FROM text_lines
UNION ALL SELECT CASE WHEN starts_with(value, 'a') THEN 'Awords' ELSE 'Others' END AS sink, seq, value FROM text_lines
