-- The venue with a missing name_d filled from the first search hit of its short name.
WITH pubs AS (SELECT DISTINCT * FROM publications),
hits AS (SELECT lower(trim(short_name)) AS k, full_name,
                row_number() OVER (PARTITION BY lower(trim(short_name)) ORDER BY hit_rank, full_name NULLS LAST) AS r
         FROM venue_names)
SELECT _id, {'_id': venue._id, 'issn': venue.issn, 'name': venue.name, 'name_d': coalesce(venue.name_d, h.full_name),
             'name_s': venue.name_s, 'online_issn': venue.online_issn, 'publisher': venue.publisher, 'raw': venue.raw,
             'raw_zh': venue.raw_zh, 'sid': venue.sid, 'src': venue.src, 't': venue.t, 'type': venue.type} AS venue
FROM pubs LEFT JOIN hits h ON h.k = lower(trim(venue.name_s)) AND h.r = 1
