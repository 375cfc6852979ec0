-- Each order with its buyer's level and gender when it was placed.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM maxwell_records),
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
),
orders AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(d, '$.user_id') AS BIGINT) AS user_id,
         json_extract_string(d, '$.create_time') AS create_time,
         TRY_CAST(json_extract_string(d, '$.final_total_amount') AS DECIMAL(38,2)) AS amount,
         epoch(TRY_CAST(json_extract_string(d, '$.create_time') AS TIMESTAMP)) - 28800 AS second
  FROM msg
  WHERE tbl = 'order_info' AND type IN ('insert', 'bootstrap-insert')
    AND TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(d, '$.id') AS BIGINT)
                             ORDER BY "timestamp", "offset", "partition") = 1
),
versions AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS uid, ts, xid, "partition", "offset",
         CASE WHEN type <> 'delete' THEN json_extract_string(d, '$.user_level') END AS user_level,
         CASE WHEN type <> 'delete' THEN json_extract_string(d, '$.gender') END AS gender
  FROM msg WHERE tbl = 'user_info' AND type IN ('insert', 'update', 'delete', 'bootstrap-insert') AND ts IS NOT NULL
  UNION ALL SELECT id, NULL, NULL, NULL, NULL, CAST(user_level AS VARCHAR), gender FROM user_dim
)
SELECT o.id, o.user_id, o.create_time, v.user_level, v.gender
FROM orders o LEFT JOIN versions v ON v.uid = o.user_id AND o.second IS NOT NULL AND (v.ts IS NULL OR v.ts <= o.second)
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.ts DESC NULLS LAST, v.xid DESC NULLS LAST,
                                                      v."partition" DESC NULLS LAST, v."offset" DESC NULLS LAST) = 1
