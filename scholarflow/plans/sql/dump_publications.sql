-- Raw dump records with NumberInt(n) unwrapped outside strings, key fields parsed and
-- a malformed flag for records that are not a JSON object.
WITH u AS (SELECT record_no,
                  regexp_replace(body, '("[^"\\]*(?:\\.[^"\\]*)*")|NumberInt\((-?[0-9]+)\)', '\1\2', 'g') AS j
           FROM dump_records),
v AS (SELECT record_no, j, coalesce(json_valid(j), false) AS valid FROM u),
good AS (SELECT record_no, j FROM v WHERE valid AND json_type(j) = 'OBJECT')
SELECT record_no,
       json_extract_string(j, '$._id') AS _id,
       json_extract_string(j, '$.title') AS title,
       json_extract_string(j, '$.year') AS year,
       json_extract_string(j, '$.n_citation') AS n_citation,
       TRY_CAST(json_extract(j, '$.venue.type') AS BIGINT) AS venue_type,
       json_array_length(j, '$.authors')::INTEGER AS n_authors,
       false AS malformed
FROM good
UNION ALL
SELECT record_no, NULL, NULL, NULL, NULL, NULL, NULL, true FROM v WHERE record_no NOT IN (SELECT record_no FROM good)
