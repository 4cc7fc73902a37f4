-- speciality_associations: expected result in DuckDB SQL over the feed tables.
WITH p AS (SELECT seq, arrived, (CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END) AS nf, regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS handle,
                  regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS specialities FROM speciality_lines),
t AS (SELECT seq, arrived, handle, specialities FROM p WHERE nf >= 2),
i AS (SELECT seq, arrived, handle,
             CASE WHEN specialities = '' THEN [''] ELSE string_split(rtrim(specialities, chr(9)), chr(9)) END AS items
      FROM t),
e AS (SELECT seq, arrived, handle, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
             regexp_replace(unnest(items), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item FROM i),
d AS (SELECT DISTINCT handle, lower(item) AS item FROM e WHERE item <> ''),
n AS (SELECT item, count(*) AS tutors FROM d GROUP BY item),
p2 AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS tutors FROM d a JOIN d b USING (handle)
       WHERE a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, p2.tutors, p2.tutors * (SELECT count(DISTINCT handle) FROM d) / (x.tutors * y.tutors) AS lift
FROM p2 JOIN n x ON x.item = item_a JOIN n y ON y.item = item_b
