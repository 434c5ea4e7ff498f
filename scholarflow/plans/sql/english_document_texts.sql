-- Search text of English records: title and abstract ('' when NULL) joined by one space.
SELECT _id, coalesce(title, '') AS title, coalesce(abstract, '') AS abstract,
       coalesce(title, '') || ' ' || coalesce(abstract, '') AS text
FROM publications WHERE lang = 'en'
