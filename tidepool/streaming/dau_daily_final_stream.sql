-- Devices of each day that is closed: a record arrived 24 hours or more after its end.
-- Logs that arrived later do not count.
WITH p AS (SELECT "timestamp", trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM log_records),
starts AS (
  SELECT "timestamp", json_extract_string(v, '$.common.mid') AS mid, json_extract_string(v, '$.ts') AS ts
  FROM (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
  WHERE json_type(v, '$.start') <> 'NULL' AND json_type(v, '$.common') = 'OBJECT'
),
days AS (
  SELECT mid, "timestamp", date_trunc('day', epoch_ms(CAST(ts AS BIGINT))) AS day FROM starts
  WHERE mid IS NOT NULL AND regexp_matches(ts, '^-?[0-9]+$')
)
SELECT strftime(day, '%Y-%m-%d') AS dt, count(DISTINCT mid) AS devices FROM days
WHERE timezone('UTC', "timestamp") < day + INTERVAL 2 DAY
  AND day + INTERVAL 2 DAY <= (SELECT timezone('UTC', max("timestamp")) FROM log_records)
GROUP BY day
