-- All records and the English ones.
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE lang = 'en')::BIGINT AS english FROM publications
