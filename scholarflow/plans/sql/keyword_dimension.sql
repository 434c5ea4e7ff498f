-- Distinct keywords of publications with at least one author.
SELECT DISTINCT keyword FROM (SELECT unnest(keywords) AS keyword FROM publications WHERE len(authors) > 0)
