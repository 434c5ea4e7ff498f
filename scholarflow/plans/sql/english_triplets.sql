-- Author-paper edges of English papers with the paper title and the author's name.
SELECT e._id AS author_id, _id AS paper_id, title, e.name AS author_name
FROM (SELECT _id, title, lang, unnest(authors) AS e FROM publications)
WHERE e._id IS NOT NULL AND lang = 'en'
