-- Stored vectors search cannot use, first reason.
SELECT id, reason FROM (
  SELECT id, CASE WHEN embedding IS NULL THEN 'null'
                  WHEN len(embedding) <> 384 THEN 'wrong_size'
                  WHEN list_count(embedding) <> len(embedding) THEN 'null_value'
                  WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
                  WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero' END AS reason
  FROM chunk_vectors) WHERE reason IS NOT NULL
