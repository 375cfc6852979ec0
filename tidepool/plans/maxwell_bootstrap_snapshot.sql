-- The user table as re-read by a Maxwell bootstrap.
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
b AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS id, d
  FROM msg WHERE tbl = 'user_info' AND type = 'bootstrap-insert'
    AND TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(d, '$.id') AS BIGINT)
                             ORDER BY ts DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
)
SELECT id, json_extract_string(d, '$.login_name') AS login_name, json_extract_string(d, '$.nick_name') AS nick_name, json_extract_string(d, '$.user_level') AS user_level, json_extract_string(d, '$.birthday') AS birthday, json_extract_string(d, '$.gender') AS gender, json_extract_string(d, '$.create_time') AS create_time, json_extract_string(d, '$.operate_time') AS operate_time
FROM b
