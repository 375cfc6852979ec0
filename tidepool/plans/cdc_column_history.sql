-- Runs of Canal messages that agree on the type of a table's column.
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM canal_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
m AS (
  SELECT "partition", "offset", json_extract_string(v, '$.table') AS tbl, CAST(json_extract(v, '$.es') AS BIGINT) AS es,
         TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) AS id, json_extract(v, '$.mysqlType') AS types
  FROM o
  WHERE json_type(v, '$.table') = 'VARCHAR' AND json_type(v, '$.es') IN ('BIGINT', 'UBIGINT')
    AND json_type(v, '$.mysqlType') = 'OBJECT'),
c AS (SELECT *, unnest(json_keys(types)) AS col FROM m),
reports AS (
  SELECT * EXCLUDE (types), json_extract_string(types, '$."' || col || '"') AS type
  FROM c WHERE json_type(types, '$."' || col || '"') = 'VARCHAR'),
cut AS (
  SELECT *, coalesce(lag(type) OVER w = type, false) AS same FROM reports
  WINDOW w AS (PARTITION BY tbl, col ORDER BY es, id NULLS FIRST, "partition", "offset")),
numbered AS (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER w AS version FROM cut
  WINDOW w AS (PARTITION BY tbl, col ORDER BY es, id NULLS FIRST, "partition", "offset" ROWS UNBOUNDED PRECEDING))
SELECT tbl AS "table", col AS column_name, version, min(type) AS type, min(es) AS first_es, max(es) AS last_es,
       count(*) AS messages
FROM numbered GROUP BY tbl, col, version
