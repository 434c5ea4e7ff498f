-- De-duplicated publications with an author whose name is NULL.
SELECT _id, title, len(authors)::INTEGER AS n_authors, len(list_filter(authors, lambda a: a.name IS NULL))::INTEGER AS unnamed
FROM (SELECT DISTINCT * FROM publications)
WHERE len(list_filter(authors, lambda a: a.name IS NULL)) > 0
