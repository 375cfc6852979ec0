-- Signed-in users per day (UTC+8), those who ordered, and those who also paid.
WITH parsed AS (
  SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM log_records
), starts AS (
  SELECT json_extract_string(v, '$.common.mid') AS mid,
         json_extract_string(v, '$.common.uid') AS uid,
         json_extract_string(v, '$.ts') AS ts_text
  FROM parsed
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.start') IS NOT NULL AND json_type(v, '$.start') <> 'NULL'
    AND json_type(v, '$.common') = 'OBJECT'
), active AS (
  SELECT DISTINCT mid, uid, CAST(epoch_ms(CAST(ts_text AS BIGINT) + 28800000) AS DATE) AS day
  FROM starts
  WHERE mid IS NOT NULL AND regexp_matches(ts_text, '^-?[0-9]+$')
), users AS (
  SELECT DISTINCT strftime(day, '%Y-%m-%d') AS dt, uid FROM active WHERE uid IS NOT NULL
), changes AS (
  SELECT "timestamp", "offset", "partition", CASE WHEN json_valid(value) THEN value END AS v
  FROM maxwell_records
), inserts AS (
  SELECT *, json_extract_string(v, '$.table') AS tbl,
         CAST(TRY_CAST(json_extract_string(v, '$.data.user_id') AS BIGINT) AS VARCHAR) AS uid
  FROM changes
  WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.data') = 'OBJECT'
    AND json_extract_string(v, '$.type') IN ('insert', 'bootstrap-insert')
), orders AS (
  SELECT uid, left(json_extract_string(v, '$.data.create_time'), 10) AS dt
  FROM inserts
  WHERE tbl = 'order_info' AND json_extract_string(v, '$.data.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(v, '$.data.id')
                             ORDER BY "timestamp", "offset", "partition") = 1
), payments AS (
  SELECT uid, left(json_extract_string(v, '$.data.payment_time'), 10) AS dt
  FROM inserts WHERE tbl = 'payment_info'
)
SELECT dt, count(*) AS active_users,
       count(*) FILTER ((dt, uid) IN (SELECT (dt, uid) FROM orders WHERE dt IS NOT NULL AND uid IS NOT NULL)) AS ordered_users,
       count(*) FILTER ((dt, uid) IN (SELECT (dt, uid) FROM orders WHERE dt IS NOT NULL AND uid IS NOT NULL)
                        AND (dt, uid) IN (SELECT (dt, uid) FROM payments WHERE dt IS NOT NULL AND uid IS NOT NULL)) AS paid_users
FROM users GROUP BY dt
