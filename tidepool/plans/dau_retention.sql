-- Active devices per day (UTC), and how many are active again 1 and 7 days later.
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
  SELECT DISTINCT mid, uid, CAST(epoch_ms(CAST(ts_text AS BIGINT)) AS DATE) AS day
  FROM starts
  WHERE mid IS NOT NULL AND regexp_matches(ts_text, '^-?[0-9]+$')
), days AS (SELECT DISTINCT mid, day FROM active)
SELECT strftime(d.day, '%Y-%m-%d') AS dt, count(*) AS devices,
       count(a.mid) AS back_1d, count(b.mid) AS back_7d
FROM days d
LEFT JOIN days a ON a.mid = d.mid AND a.day = d.day + 1
LEFT JOIN days b ON b.mid = d.mid AND b.day = d.day + 7
GROUP BY d.day
