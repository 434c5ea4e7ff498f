-- Per author id, the known citation counts of its authorships, highest first.
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
a AS (SELECT e._id AS author_id, c FROM (SELECT unnest(authors) AS e, CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END AS c FROM papers) WHERE e._id IS NOT NULL)
SELECT author_id, list_sort(list(c), 'DESC') AS citations FROM a WHERE c IS NOT NULL GROUP BY author_id
