-- The five authors with the most author-paper edges.
WITH d AS (SELECT e._id AS author_id, count(*)::BIGINT AS papers
           FROM (SELECT _id, unnest(authors) AS e FROM publications) WHERE e._id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY papers DESC, author_id))::INTEGER AS rank, author_id, papers FROM d ORDER BY rank LIMIT 5
