-- text_line_scan: expected result in DuckDB SQL over the feed tables.
SELECT seq, channel, value FROM text_lines
