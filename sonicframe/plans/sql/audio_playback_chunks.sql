-- Every non-empty file cut into ordered 1,024-byte chunks (the last one shorter).
WITH f AS (SELECT substr(path, 25) AS relative_path, content, octet_length(content) AS n FROM audio_files),
c AS (SELECT *, CAST(ceil(n / 1024.0) AS INTEGER) AS n_chunks FROM f WHERE n > 0),
s AS (SELECT *, unnest(range(n_chunks)) AS seq FROM c)
SELECT relative_path, CAST(seq AS INTEGER) AS seq, n_chunks,
       content[seq * 1024 + 1 : least(n, (seq + 1) * 1024)] AS chunk
FROM s
