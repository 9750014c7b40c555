-- Exact cosine of all vector pairs; all-zero pairs count as 1.
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS e, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS nn
           FROM listing_vectors),
p AS (
  SELECT a.vec_id AS a_vec_id, b.vec_id AS b_vec_id,
         CASE WHEN a.nn = 0 AND b.nn = 0 THEN 1.0
              WHEN a.nn = 0 OR b.nn = 0 THEN 0.0
              ELSE list_dot_product(a.e, b.e) / (sqrt(a.nn) * sqrt(b.nn)) END AS cosine
  FROM v a JOIN v b ON a.vec_id < b.vec_id)
SELECT * FROM p WHERE cosine >= 0.85
