-- Canal rows routed per table, over the records at or after the stored positions of canal_router.
WITH positions AS (
  SELECT partition_id, topic_offset FROM offset_ledger
  WHERE group_id = 'canal_router' AND topic = 'db_canal'),
recs AS (
  SELECT DISTINCT r."partition", r."offset", r."timestamp", r.value
  FROM canal_records r LEFT JOIN positions q ON r."partition" = q.partition_id
  WHERE q.topic_offset IS NULL OR r."offset" >= q.topic_offset),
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
)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos,
       'ODS_CANAL_' || upper(tbl) AS topic,
       tbl || '_' || coalesce(json_extract_string(e, '$.id'), 'null') AS key,
       to_json(map_from_entries(list_sort(list_filter(list_transform(json_keys(e), lambda k: struct_pack(k := k, v := json_extract(e, '$."' || k || '"'))), lambda x: json_type(x.v) <> 'NULL')))) AS value,
       type
FROM el
