-- Workshop, journal or conference per publication.
SELECT _id, CASE WHEN coalesce(contains(venue.raw, '@'), false) THEN 'workshop'
                 WHEN coalesce(volume, '') <> '' OR coalesce(issue, '') <> '' THEN 'journal'
                 ELSE 'conference' END AS pub_type
FROM publications
