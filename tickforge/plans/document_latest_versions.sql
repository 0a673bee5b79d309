-- Current put of each document object (latest time, then larger version).
SELECT bucket, object_key, version_id, last_modified, octet_length(body) AS n_bytes
FROM doc_objects
QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) = 1
