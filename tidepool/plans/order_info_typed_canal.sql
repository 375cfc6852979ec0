-- Typed orders: the first-arriving INSERT element of each order id, from Canal.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM canal_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
env AS (
  SELECT "partition", "offset", "timestamp", v,
         json_extract_string(v, '$.table') AS tbl,
         json_extract_string(v, '$.type') AS type,
         json_extract(v, '$.data[*]') AS rows
  FROM o
  WHERE json_type(v, '$.table') = 'VARCHAR' AND json_type(v, '$.data') = 'ARRAY'
    AND NOT coalesce(json_extract_string(v, '$.isDdl') = 'true', false)
    AND coalesce(list_bool_and(list_transform(json_extract(v, '$.data[*]'), lambda e: json_type(e) = 'OBJECT')), true)
),
el AS (
  SELECT "partition", "offset", "timestamp", tbl, type, rows[pos + 1] AS d, pos
  FROM (SELECT *, unnest(range(len(rows))) AS pos FROM env)
),
ord AS (
  SELECT * FROM el
  WHERE tbl = 'order_info' AND type = 'INSERT'
    AND TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(d, '$.id') AS BIGINT)
                             ORDER BY "timestamp", "offset", "partition", pos) = 1
)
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
