-- One row per paper and author element with its byline position.
SELECT _id, (pos)::INTEGER AS author_rank, e._id AS author_id, e.name AS author_name, e.org AS author_org
FROM (SELECT _id, unnest(authors) AS e, unnest(generate_series(1, len(authors))) AS pos FROM publications WHERE len(authors) > 0)
