-- Citation statistics per publication type of valid papers.
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
t AS (SELECT CASE WHEN coalesce(contains(venue.raw, '@'), false) THEN 'workshop'
                  WHEN coalesce(volume, '') <> '' OR coalesce(issue, '') <> '' THEN 'journal'
                  ELSE 'conference' END AS pub_type, CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+') THEN TRY_CAST(trim(n_citation) AS BIGINT) END AS c FROM papers)
SELECT pub_type, count(*)::BIGINT AS papers, count(c)::BIGINT AS known, avg(c)::DOUBLE AS mean_citations, max(c) AS max_citations
FROM t GROUP BY pub_type
