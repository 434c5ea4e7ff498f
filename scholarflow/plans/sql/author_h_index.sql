-- Papers (authorships) and h-index per author id over valid, de-duplicated papers.
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
a AS (SELECT e._id AS author_id, c FROM (SELECT unnest(authors) AS e, CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END AS c FROM papers) WHERE e._id IS NOT NULL),
r AS (SELECT author_id, c, row_number() OVER (PARTITION BY author_id ORDER BY c DESC NULLS LAST) AS rn FROM a)
SELECT author_id, count(*)::BIGINT AS papers, count(*) FILTER (WHERE c IS NOT NULL AND c >= rn)::BIGINT AS h_index
FROM r GROUP BY author_id HAVING count(c) > 0
