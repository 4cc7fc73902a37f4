-- course_field_initials: expected result in DuckDB SQL over the feed tables.
SELECT seq, array_to_string(list_transform(
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN [] ELSE string_split(rtrim(value, ','), ',') END,
    lambda x: substring(x, 1, 1)), '') AS initials FROM course_lines
