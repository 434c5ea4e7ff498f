-- Equal-width histogram of known citation counts of valid papers; the width is the
-- narrower of Sturges and Freedman-Diaconis (floored at range / (2 * sqrt(n))).
WITH papers AS (
    SELECT * FROM (SELECT DISTINCT * FROM publications)
    WHERE authors IS NOT NULL AND len(string_split(title, ' ')) >= 2
),
k AS (SELECT c FROM (SELECT CASE WHEN regexp_full_match(trim(n_citation), '[+-]?[0-9]+')
                                 THEN TRY_CAST(trim(n_citation) AS BIGINT) END AS c FROM papers)
      WHERE c IS NOT NULL),
s AS (SELECT count(*) AS n, min(c)::DOUBLE AS lo, max(c)::DOUBLE AS hi,
             quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.75) AS q3 FROM k),
b AS (SELECT *, hi - lo AS rng,
             CASE WHEN hi = lo THEN 1
                  ELSE ceil((hi - lo) / least((hi - lo) / (log2(n) + 1),
                                              greatest(2 * (q3 - q1) / pow(n, 1.0 / 3), (hi - lo) / (2 * sqrt(n)))))::INTEGER
             END AS bins
      FROM s WHERE n > 0),
e AS (SELECT i::INTEGER AS bin, bins, lo, hi, rng FROM (SELECT unnest(generate_series(0, bins - 1)) AS i, * FROM b)),
edges AS (SELECT bin, bins,
                 CASE WHEN rng = 0 THEN lo ELSE lo + bin * rng / bins END AS blo,
                 CASE WHEN rng = 0 THEN hi ELSE lo + (bin + 1) * rng / bins END AS bhi
          FROM e)
SELECT bin, blo AS lo, bhi AS hi,
       (SELECT count(*) FROM k WHERE k.c >= edges.blo AND (k.c < edges.bhi OR (edges.bin = edges.bins - 1 AND k.c <= edges.bhi)))::BIGINT AS count
FROM edges
