-- Each order flagged as its user's earliest by create_time, then id.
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
ord AS (
  SELECT * FROM msg
  WHERE tbl = 'order_info' AND type IN ('insert', 'bootstrap-insert')
    AND TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(d, '$.id') AS BIGINT)
                             ORDER BY "timestamp", "offset", "partition") = 1
),
typed AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(d, '$.province_id') AS BIGINT) AS province_id,
       json_extract_string(d, '$.order_status') AS order_status,
       TRY_CAST(json_extract_string(d, '$.user_id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(d, '$.final_total_amount') AS DOUBLE) AS final_total_amount,
       TRY_CAST(json_extract_string(d, '$.benefit_reduce_amount') AS DOUBLE) AS benefit_reduce_amount,
       TRY_CAST(json_extract_string(d, '$.original_total_amount') AS DOUBLE) AS original_total_amount,
       TRY_CAST(json_extract_string(d, '$.feight_fee') AS DOUBLE) AS feight_fee,
       json_extract_string(d, '$.expire_time') AS expire_time,
       json_extract_string(d, '$.create_time') AS create_time,
       json_extract_string(d, '$.operate_time') AS operate_time,
         substr(json_extract_string(d, '$.create_time'), 1, 10) AS create_date,
         substr(json_extract_string(d, '$.create_time'), 12, 2) AS create_hour
  FROM ord
),
flags AS (
  SELECT id, CASE WHEN user_id IS NULL THEN NULL
                  WHEN row_number() OVER (PARTITION BY user_id ORDER BY create_time NULLS LAST, id) = 1 THEN '1'
                  ELSE '0' END AS if_first_order
  FROM typed
),
ages AS (
  SELECT t.id, u.gender AS user_gender,
         CASE WHEN u.birthday IS NULL OR TRY_CAST(t.create_date AS DATE) IS NULL THEN NULL
              WHEN date_sub('year', u.birthday, TRY_CAST(t.create_date AS DATE)) < 20 THEN '<20'
              WHEN date_sub('year', u.birthday, TRY_CAST(t.create_date AS DATE)) <= 30 THEN '20-30'
              ELSE '>30' END AS user_age_group
  FROM typed t LEFT JOIN user_dim u ON t.user_id = u.id
)
SELECT t.id, t.user_id, f.if_first_order FROM typed t JOIN flags f USING (id)
