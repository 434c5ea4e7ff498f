-- Count, mean, sample stddev, min and max of known citation counts of valid papers.
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
k AS (SELECT CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END AS c FROM papers)
SELECT count(c)::BIGINT AS n, avg(c)::DOUBLE AS mean, stddev_samp(c)::DOUBLE AS stddev, min(c) AS min, max(c) AS max FROM k
