-- Chunks stored more than once under the same document, place and text.
SELECT doc_key, chunk_pos, content, count(*) AS copies, min(id) AS kept_id, list_sort(list(id)) AS ids
FROM chunk_vectors WHERE doc_key IS NOT NULL
GROUP BY doc_key, chunk_pos, content HAVING count(*) >= 2
