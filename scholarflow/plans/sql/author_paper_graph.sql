-- Author -> paper edges with the paper's attributes, NULL ends dropped.
SELECT e._id AS src, _id AS dst, title, lang, year, n_citation
FROM (SELECT _id, title, lang, year, n_citation, unnest(authors) AS e FROM publications)
WHERE e._id IS NOT NULL AND _id IS NOT NULL
