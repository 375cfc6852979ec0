-- Each product's displays, views, cart and favourite actions and sales by day (UTC+8).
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
sales AS (
  SELECT substr(json_extract_string(d, '$.create_time'), 1, 10) AS dt,
         TRY_CAST(json_extract_string(d, '$.sku_id') AS BIGINT) AS sku_id,
         coalesce(TRY_CAST(json_extract_string(d, '$.sku_num') AS BIGINT), 0) AS units,
         coalesce(TRY_CAST(json_extract_string(d, '$.order_price') AS DECIMAL(18,2))
                  * TRY_CAST(json_extract_string(d, '$.sku_num') AS BIGINT), 0) AS amount,
         EXISTS (SELECT 1 FROM latest pay WHERE pay.tbl = 'payment_info' AND pay.type <> 'delete'
                 AND TRY_CAST(json_extract_string(pay.d, '$.order_id') AS BIGINT)
                     = TRY_CAST(json_extract_string(latest.d, '$.order_id') AS BIGINT)) AS paid
  FROM latest WHERE tbl = 'order_detail' AND type <> 'delete'
),
texts AS (SELECT DISTINCT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v, value FROM log_records),
events AS (
  SELECT v, json_extract_string(v, '$.ts') AS ts FROM texts
  WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END
    AND NOT coalesce(json_type(v, '$.start') <> 'NULL', false)
),
details AS (
  SELECT 'page' AS kind, json_extract(v, '$.page') AS body, ts FROM events
  UNION ALL
  SELECT 'display', unnest(CAST(json_extract(v, '$.displays') AS JSON[])), ts FROM events
  WHERE json_type(v, '$.displays') = 'ARRAY'
  UNION ALL
  SELECT 'action', unnest(CAST(json_extract(v, '$.actions') AS JSON[])), ts FROM events
  WHERE json_type(v, '$.actions') = 'ARRAY'
),
rows_ AS (
  SELECT kind, body, json_extract_string(body, '$.item') AS item,
         CASE WHEN kind = 'action' AND regexp_matches(json_extract_string(body, '$.ts'), '^-?[0-9]+$')
              THEN json_extract_string(body, '$.ts') ELSE ts END AS ts
  FROM details WHERE json_type(body) = 'OBJECT' AND json_extract_string(body, '$.item_type') = 'sku_id'
),
acts AS (
  SELECT strftime(epoch_ms(CAST(ts AS BIGINT) + 28800000), '%Y-%m-%d') AS dt, CAST(item AS BIGINT) AS sku_id,
         CAST(kind = 'display' AS INT) AS displays,
         CAST(kind = 'page' AND coalesce(json_extract_string(body, '$.page_id') = 'good_detail', false) AS INT) AS views,
         CAST(kind = 'action' AND coalesce(json_extract_string(body, '$.action_id') = 'cart_add', false) AS INT) AS cart_adds,
         CAST(kind = 'action' AND coalesce(json_extract_string(body, '$.action_id') = 'favor_add', false) AS INT) AS favor_adds
  FROM rows_ WHERE regexp_matches(ts, '^-?[0-9]+$') AND regexp_matches(item, '^-?[0-9]+$')
),
counted AS (
  SELECT dt, sku_id, displays, views, cart_adds, favor_adds, 0 AS units, 0 AS amount, 0 AS paid_amount FROM acts
  WHERE displays + views + cart_adds + favor_adds > 0
  UNION ALL
  SELECT dt, sku_id, 0, 0, 0, 0, units, amount, CASE WHEN paid THEN amount ELSE 0 END
  FROM sales WHERE dt IS NOT NULL AND sku_id IS NOT NULL
)
SELECT dt, sku_id, sum(displays) AS displays, sum(views) AS views, sum(cart_adds) AS cart_adds,
       sum(favor_adds) AS favor_adds, sum(units) AS units, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid_amount
FROM counted GROUP BY dt, sku_id
