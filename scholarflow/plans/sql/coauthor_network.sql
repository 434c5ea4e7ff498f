-- Common papers of every two authors.
WITH wrote AS (SELECT DISTINCT _id AS paper, author._id AS author FROM (SELECT _id, unnest(authors) AS author FROM publications))
SELECT a.author AS author_a, b.author AS author_b, count(*) AS papers
FROM wrote a JOIN wrote b ON a.paper = b.paper AND a.author < b.author
GROUP BY ALL
