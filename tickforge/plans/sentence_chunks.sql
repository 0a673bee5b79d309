-- Sentence pieces of current documents: split at '.', strip Python whitespace, drop empty.
WITH d AS (SELECT doc_key, list_filter(list_transform(string_split(text, '.'), lambda x: trim(x, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), lambda x: x <> '') AS l
           FROM (@document_read@))
SELECT doc_key, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS chunk_pos, unnest(l) AS content FROM d
