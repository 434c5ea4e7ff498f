-- The ten valid papers with the most citations, ties to the smaller id.
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
p AS (SELECT _id, max(CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END) AS citations FROM papers GROUP BY _id HAVING max(CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END) IS NOT NULL)
SELECT (row_number() OVER (ORDER BY citations DESC, _id))::INTEGER AS rank, _id, citations FROM p ORDER BY rank LIMIT 10
