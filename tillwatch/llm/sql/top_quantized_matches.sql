WITH whole AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
  FROM embeddings
  WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.components, v.components)::BIGINT AS score
  FROM whole q JOIN whole v ON q.vec_id != v.vec_id AND len(q.components) = len(v.components)
  WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
