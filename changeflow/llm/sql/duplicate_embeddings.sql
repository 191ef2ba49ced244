-- Links at a cosine of 0.93 within each label and their components, by comparing all pairs.
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT links.other, root FROM reachable JOIN links USING (vec_id) WHERE root < links.other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(root) AS component_id,
    min(root) = vec_id AS kept
FROM reachable
GROUP BY vec_id
