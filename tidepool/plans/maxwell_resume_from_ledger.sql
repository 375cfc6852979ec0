-- Maxwell rows routed per table, over the records at or after the stored positions of maxwell_router.
WITH positions AS (
  SELECT partition_id, topic_offset FROM offset_ledger
  WHERE group_id = 'maxwell_router' AND topic = 'db_maxwell'),
recs AS (
  SELECT DISTINCT r."partition", r."offset", r."timestamp", r.value
  FROM maxwell_records r LEFT JOIN positions q ON r."partition" = q.partition_id
  WHERE q.topic_offset IS NULL OR r."offset" >= q.topic_offset),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
msg AS (
  SELECT "partition", "offset", "timestamp", v,
         json_extract_string(v, '$.table') AS tbl,
         json_extract_string(v, '$.type') AS type,
         TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(v, '$.xid') AS BIGINT) AS xid,
         json_extract(v, '$.data') AS d
  FROM o
  WHERE json_type(v, '$.type') = 'VARCHAR'
    AND json_extract_string(v, '$.type') NOT IN ('bootstrap-start', 'bootstrap-complete')
    AND json_type(v, '$.table') = 'VARCHAR' AND json_type(v, '$.data') = 'OBJECT'
)
SELECT "partition", "offset",
       'ODS_MAXWELL_' || upper(tbl) AS topic,
       tbl || '_' || coalesce(json_extract_string(d, '$.id'), 'null') AS key,
       to_json(map_from_entries(list_sort(list_transform(
         list_filter(list_transform(json_keys(d), lambda k: struct_pack(k := k, v := json_extract(d, '$."' || k || '"'))),
                     lambda x: json_type(x.v) <> 'NULL'),
         -- A whole decimal such as 12.0 is written 12.
         lambda x: struct_pack(k := x.k, v := CASE WHEN json_type(x.v) = 'DOUBLE' AND x.v::VARCHAR LIKE '%.0'
                                                   THEN left(x.v::VARCHAR, -2)::JSON ELSE x.v END))))) AS value,
       type
FROM msg
