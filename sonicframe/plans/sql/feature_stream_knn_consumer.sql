-- Per partition: the 5 nearest of its first 100 valid messages to the first one (same feature length).
WITH t AS (SELECT "partition", "offset", "timestamp", value AS value_bytes, try(decode(value)) AS s FROM feature_messages),
v AS (SELECT *, CASE WHEN s IS NOT NULL THEN json_valid(s) ELSE false END AS ok FROM t),
j AS (SELECT *, CASE WHEN ok THEN json_type(s) = 'OBJECT' ELSE false END AS is_obj FROM v),
f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(s, '$.file') END AS ft,
    CASE WHEN is_obj AND json_type(s, '$.features') = 'ARRAY' THEN json_extract(s, '$.features[*]') END AS fe
  FROM j
), g AS (
  SELECT *,
    CASE WHEN s IS NULL THEN 'bad_utf8'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN ft IS DISTINCT FROM 'VARCHAR' THEN 'missing_file'
         WHEN fe IS NULL OR len(fe) = 0
              OR NOT list_bool_and(list_transform(fe, lambda x: json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')))
           THEN 'bad_features'
    END AS error
  FROM f
),
p AS (
  SELECT "partition", "offset", "timestamp", value_bytes AS value,
    json_extract_string(s, '$.file') AS file, list_transform(fe, lambda x: CAST(x AS DOUBLE)) AS features
  FROM g WHERE error IS NULL
),
buf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rn FROM p) WHERE rn <= 100),
full_parts AS (SELECT "partition" FROM buf GROUP BY 1 HAVING count(*) >= 100),
q AS (SELECT "partition", "offset" AS query_offset, file AS query_file, features AS qf FROM buf WHERE rn = 1),
d AS (
  SELECT b."partition", q.query_offset, q.query_file, b."offset", b.file,
         sqrt(list_sum(list_transform(list_zip(b.features, q.qf), lambda t: (t[1] - t[2]) * (t[1] - t[2])))) AS distance
  FROM buf b JOIN q USING ("partition") JOIN full_parts USING ("partition")
  WHERE len(b.features) = len(q.qf)
), r AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY round(distance, 9), "offset") AS rank FROM d)
SELECT "partition", query_offset, query_file, CAST(rank AS INTEGER) AS rank, "offset", file, distance FROM r WHERE rank <= 5
