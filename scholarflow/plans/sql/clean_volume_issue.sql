-- Volume and issue reduced to digits and dots.
SELECT _id, regexp_replace(volume, '[^0-9.]', '', 'g') AS volume_clean, regexp_replace(issue, '[^0-9.]', '', 'g') AS issue_clean
FROM publications
