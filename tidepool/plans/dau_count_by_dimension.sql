-- Devices per day by area, channel and version of their first launch (UTC).
WITH parsed AS (
  SELECT "partition", "offset", "timestamp", trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v
  FROM log_records
), starts AS (
  SELECT *,
         json_extract_string(v, '$.common.mid') AS mid,
         json_extract_string(v, '$.ts') AS ts_text
  FROM parsed
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.start') IS NOT NULL AND json_type(v, '$.start') <> 'NULL'
    AND json_type(v, '$.common') = 'OBJECT'
), ok AS (
  SELECT *, CAST(ts_text AS BIGINT) AS ts, strftime(epoch_ms(CAST(ts_text AS BIGINT)), '%Y-%m-%d') AS dt
  FROM starts
  WHERE mid IS NOT NULL AND regexp_matches(ts_text, '^-?[0-9]+$')
), firsts AS (
  SELECT mid,
         json_extract_string(v, '$.common.uid') AS uid,
         json_extract_string(v, '$.common.ar') AS ar,
         json_extract_string(v, '$.common.ch') AS ch,
         json_extract_string(v, '$.common.vc') AS vc,
         dt, strftime(epoch_ms(ts), '%H') AS hr, ts
  FROM ok
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "offset", "partition") = 1
)
SELECT dt, 'ar' AS dimension, ar AS value, count(*) AS devices FROM firsts GROUP BY dt, ar
UNION ALL SELECT dt, 'ch', ch, count(*) FROM firsts GROUP BY dt, ch
UNION ALL SELECT dt, 'vc', vc, count(*) FROM firsts GROUP BY dt, vc
