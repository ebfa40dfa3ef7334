-- Every query against every other vector. For embeddings of one length under distinct ids.
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS double)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(asked.vector, other.vector) AS bigint) AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS integer) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
