-- Authorship rows of valid papers with their author's h-index.
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
rows AS (SELECT _id, title, n_citation, e._id AS author_id, e.name AS author_name, c
         FROM (SELECT _id, title, n_citation, unnest(authors) AS e, CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END AS c FROM papers) WHERE e._id IS NOT NULL),
r AS (SELECT author_id, c, row_number() OVER (PARTITION BY author_id ORDER BY c DESC NULLS LAST) AS rn FROM rows),
h AS (SELECT author_id, count(*) FILTER (WHERE c IS NOT NULL AND c >= rn)::BIGINT AS h_index
      FROM r GROUP BY author_id HAVING count(c) > 0)
SELECT _id, title, n_citation, author_id, author_name, h_index FROM rows JOIN h USING (author_id)
