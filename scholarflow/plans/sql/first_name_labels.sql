-- First names of named authors and their labels from the name table, in author order.
WITH rows AS (SELECT row_number() OVER () AS rid, _id, authors FROM publications WHERE authors IS NOT NULL),
names AS (SELECT rid, pos, split_part(a.name, ' ', 1) AS first
          FROM (SELECT rid, unnest(list_filter(authors, lambda x: x.name IS NOT NULL)) AS a,
                       unnest(generate_series(1, len(list_filter(authors, lambda x: x.name IS NOT NULL)))) AS pos
                FROM rows)),
labelled AS (SELECT n.rid, n.pos, n.first, g.label FROM names n LEFT JOIN given_names g ON g.first_name = lower(trim(n.first)))
SELECT r._id, coalesce(array_to_string(list(l.first ORDER BY l.pos), ','), '') AS first_names,
       coalesce(list(l.label ORDER BY l.pos) FILTER (WHERE l.pos IS NOT NULL), []) AS labels
FROM rows r LEFT JOIN labelled l ON l.rid = r.rid
GROUP BY r.rid, r._id
