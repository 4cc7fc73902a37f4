-- line_stream_once: expected result in DuckDB SQL over the feed tables.
SELECT seq, arrived, value FROM text_lines
