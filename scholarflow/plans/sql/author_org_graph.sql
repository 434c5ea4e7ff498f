-- Author -> organisation edges, one per authorship.
SELECT e._id AS src, e.org AS dst, _id AS paper
FROM (SELECT _id, unnest(authors) AS e FROM publications)
WHERE e._id IS NOT NULL AND e.org IS NOT NULL
