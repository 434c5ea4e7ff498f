-- Comma-joined first names of each publication's named authors.
SELECT _id, array_to_string(list_transform(list_filter(authors, lambda a: a.name IS NOT NULL),
                                           lambda a: split_part(a.name, ' ', 1)), ',') AS first_names
FROM publications WHERE authors IS NOT NULL
