-- Current documents that decode as UTF-8, keyed bucket/object_key.
SELECT bucket || '/' || object_key AS doc_key, try(decode(body)) AS text
FROM (@document_latest_versions@) v JOIN doc_objects d USING (version_id, bucket, object_key)
WHERE try(decode(body)) IS NOT NULL
