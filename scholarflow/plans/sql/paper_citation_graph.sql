-- Paper -> cited paper edges from reference lists.
SELECT _id AS src, dst FROM (SELECT _id, unnest("references") AS dst FROM publications) WHERE dst IS NOT NULL
