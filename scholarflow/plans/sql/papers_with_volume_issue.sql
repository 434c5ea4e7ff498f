-- Publications whose volume and issue are both present.
SELECT _id, volume, issue FROM publications
WHERE volume IS NOT NULL AND volume NOT IN ('', 'null') AND issue IS NOT NULL AND issue NOT IN ('', 'null')
