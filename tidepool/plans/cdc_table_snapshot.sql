-- Current state per table and id after all Canal changes; deletes absent.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM canal_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
env AS (
  SELECT "partition", "offset", "timestamp", v,
         json_extract_string(v, '$.table') AS tbl,
         json_extract_string(v, '$.type') AS type,
         TRY_CAST(json_extract_string(v, '$.es') AS BIGINT) AS es,
         TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) AS msg_id,
         json_extract(v, '$.data[*]') AS rows
  FROM o
  WHERE json_type(v, '$.table') = 'VARCHAR' AND json_type(v, '$.data') = 'ARRAY'
    AND NOT coalesce(json_extract_string(v, '$.isDdl') = 'true', false)
    AND coalesce(list_bool_and(list_transform(json_extract(v, '$.data[*]'), lambda e: json_type(e) = 'OBJECT')), true)
),
el AS (
  SELECT "partition", "offset", "timestamp", tbl, type, es, msg_id, rows[pos + 1] AS e, pos
  FROM (SELECT *, unnest(range(len(rows))) AS pos FROM env)
),
ch AS (
  SELECT tbl, json_extract_string(e, '$.id') AS id, type, e
  FROM el WHERE json_extract_string(e, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tbl, json_extract_string(e, '$.id')
                             ORDER BY es DESC NULLS LAST, msg_id DESC NULLS LAST, pos DESC) = 1
)
SELECT tbl AS "table", id, to_json(map_from_entries(list_sort(list_filter(list_transform(json_keys(e), lambda k: struct_pack(k := k, v := json_extract(e, '$."' || k || '"'))), lambda x: json_type(x.v) <> 'NULL')))) AS row_json, type AS last_type
FROM ch WHERE type IS DISTINCT FROM 'DELETE'
