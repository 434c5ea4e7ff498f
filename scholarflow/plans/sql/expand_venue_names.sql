-- Short venue name to the full name of its first search hit.
WITH pubs AS (SELECT DISTINCT * FROM publications),
hits AS (SELECT lower(trim(short_name)) AS k, full_name,
                row_number() OVER (PARTITION BY lower(trim(short_name)) ORDER BY hit_rank, full_name NULLS LAST) AS r
         FROM venue_names)
SELECT _id, venue.name_s AS name_s, h.full_name AS full_venue_names
FROM pubs LEFT JOIN hits h ON h.k = lower(trim(venue.name_s)) AND h.r = 1
