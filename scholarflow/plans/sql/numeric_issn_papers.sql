-- Publications whose ISSN is only digits.
SELECT _id, issn FROM publications WHERE regexp_full_match(issn, '[0-9]+')
