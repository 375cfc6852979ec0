-- Current order lines with their order and province, and the order's amount split over them.
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM maxwell_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
msg AS (
  SELECT "partition", "offset",
         json_extract_string(v, '$.table') AS tbl,
         json_extract_string(v, '$.type') AS type,
         TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(v, '$.xid') AS BIGINT) AS xid,
         json_extract(v, '$.data') AS d
  FROM o
  WHERE json_type(v, '$.type') = 'VARCHAR'
    AND json_extract_string(v, '$.type') NOT IN ('bootstrap-start', 'bootstrap-complete')
    AND json_type(v, '$.table') = 'VARCHAR' AND json_type(v, '$.data') = 'OBJECT'
    AND json_extract_string(v, '$.data.id') IS NOT NULL
),
latest AS (
  SELECT * FROM msg
  QUALIFY row_number() OVER (PARTITION BY tbl, json_extract_string(d, '$.id')
                             ORDER BY ts DESC NULLS LAST, xid DESC NULLS LAST,
                                      "partition" DESC, "offset" DESC) = 1
),
ord AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(d, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(d, '$.province_id') AS BIGINT) AS province_id,
         json_extract_string(d, '$.order_status') AS order_status,
         substr(json_extract_string(d, '$.create_time'), 1, 10) AS create_date,
         CAST(replace(CAST(TRY_CAST(json_extract_string(d, '$.final_total_amount') AS DECIMAL(38,2)) AS VARCHAR), '.', '') AS HUGEINT) AS amount
  FROM latest WHERE tbl = 'order_info' AND type <> 'delete'
),
line AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(d, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(d, '$.sku_id') AS BIGINT) AS sku_id,
         json_extract_string(d, '$.sku_name') AS sku_name,
         TRY_CAST(json_extract_string(d, '$.order_price') AS DECIMAL(18,2)) AS order_price,
         TRY_CAST(json_extract_string(d, '$.sku_num') AS BIGINT) AS sku_num
  FROM latest WHERE tbl = 'order_detail' AND type <> 'delete'
),
weighed AS (
  SELECT *, coalesce(CAST(order_price * 100 AS HUGEINT) * sku_num, 0) AS w FROM line
),
summed AS (
  SELECT *, CAST(sum(w) OVER (PARTITION BY order_id) AS HUGEINT) AS total,
         CAST(sum(w) OVER (PARTITION BY order_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS so_far
  FROM weighed
),
provinces AS (SELECT id, min(name) AS name FROM province_dim GROUP BY id)
SELECT s.id, s.order_id, sku_id, sku_name, CAST(order_price AS DECIMAL(38,2)) AS order_price, sku_num,
       user_id, province_id, p.name AS province_name, order_status, create_date,
       CASE WHEN total <> 0 THEN
         CAST(CAST(amount // total * w + amount % total * so_far // total
                   - amount % total * (so_far - w) // total AS DECIMAL(36,0)) / 100
              AS DECIMAL(38,2)) END AS share
FROM summed s LEFT JOIN ord o ON s.order_id = o.order_id LEFT JOIN provinces p ON o.province_id = p.id
