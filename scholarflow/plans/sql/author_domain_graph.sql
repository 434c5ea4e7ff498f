-- Author -> primary domain (first field of study) edges.
SELECT e._id AS src, fos[1] AS dst, _id AS paper
FROM (SELECT _id, fos, unnest(authors) AS e FROM publications)
WHERE e._id IS NOT NULL AND fos[1] IS NOT NULL
