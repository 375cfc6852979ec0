-- Order turnover by hour, the day's total so far and that of the day before.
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
days AS (SELECT DISTINCT substr(create_time, 1, 10) AS day FROM orders WHERE create_time IS NOT NULL),
grid AS (SELECT day, lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM days, range(24) t(h)),
hours AS (
  SELECT day, hour, count(id) AS orders, coalesce(sum(amount), 0) AS amount
  FROM grid LEFT JOIN orders ON substr(create_time, 1, 10) = day AND substr(create_time, 12, 2) = hour
  GROUP BY day, hour),
summed AS (
  SELECT *, sum(amount) OVER (PARTITION BY day ORDER BY hour ROWS UNBOUNDED PRECEDING) AS so_far FROM hours)
SELECT s.day AS create_date, s.hour AS create_hour, s.orders, CAST(s.amount AS DECIMAL(38,2)) AS amount,
       CAST(s.so_far AS DECIMAL(38,2)) AS amount_so_far,
       CAST(coalesce(b.so_far, 0) AS DECIMAL(38,2)) AS amount_so_far_day_before
FROM summed s LEFT JOIN summed b
  ON b.hour = s.hour AND CAST(b.day AS DATE) = CAST(s.day AS DATE) - 1
