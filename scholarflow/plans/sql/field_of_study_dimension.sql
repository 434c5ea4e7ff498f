-- Distinct fields of study of publications with at least one author.
SELECT DISTINCT field_of_study FROM (SELECT unnest(fos) AS field_of_study FROM publications WHERE len(authors) > 0)
