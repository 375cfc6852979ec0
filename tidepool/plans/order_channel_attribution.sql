-- Each order with the app log that its buyer sent last before it.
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
logs AS (
  SELECT DISTINCT "timestamp", "offset", "partition", trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v
  FROM log_records),
seen AS (
  SELECT "timestamp", "offset", "partition", json_extract_string(v, '$.common.uid') AS uid,
         CAST(json_extract_string(v, '$.ts') AS BIGINT) AS log_ts, json_extract_string(v, '$.common.mid') AS mid,
         json_extract_string(v, '$.common.ch') AS ch, json_extract_string(v, '$.common.vc') AS vc,
         json_extract_string(v, '$.common.ar') AS ar
  FROM (SELECT * FROM logs WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
  WHERE json_type(v, '$.common') = 'OBJECT' AND regexp_matches(json_extract_string(v, '$.ts'), '^-?[0-9]+$')
)
SELECT o.id, o.user_id, s.log_ts, s.mid, s.ch, s.vc, s.ar
FROM orders o LEFT JOIN seen s ON s.uid = CAST(o.user_id AS VARCHAR) AND s.log_ts <= o.second * 1000
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.log_ts DESC NULLS LAST, s."timestamp" DESC,
                                                      s."offset" DESC, s."partition" DESC) = 1
