-- The daily index after upserting each device's first launch of each day
-- (UTC) under dau_info_<dt> with id mid; other documents stay.
WITH new_rows AS (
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
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM firsts
), new_docs AS (
  SELECT 'dau_info_' || dt AS _index, mid AS _id, * FROM new_rows
)
SELECT _index, _id, mid, uid, ar, ch, vc, dt, hr, ts FROM new_docs
UNION ALL
SELECT d._index, d._id, d.mid, d.uid, d.ar, d.ch, d.vc, d.dt, d.hr, d.ts FROM dau_docs d
WHERE NOT EXISTS (SELECT 1 FROM new_docs n WHERE n._index = d._index AND n._id = d._id)
