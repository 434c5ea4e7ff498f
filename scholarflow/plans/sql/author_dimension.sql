-- Distinct (author id, byline position) pairs.
SELECT DISTINCT e._id AS author_id, (pos)::INTEGER AS author_rank
FROM (SELECT unnest(authors) AS e, unnest(generate_series(1, len(authors))) AS pos FROM publications WHERE len(authors) > 0)
