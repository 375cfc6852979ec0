-- The user dimension after merging Maxwell user changes; the change with the
-- greatest (ts, xid, partition, offset) wins per id, a delete removes the id.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM maxwell_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
msg AS (
  SELECT "partition", "offset", v,
         json_extract_string(v, '$.table') AS tbl,
         json_extract_string(v, '$.type') AS type,
         TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(v, '$.xid') AS BIGINT) AS xid,
         json_extract(v, '$.data') AS d
  FROM o
  WHERE json_type(v, '$.type') = 'VARCHAR' AND json_type(v, '$.table') = 'VARCHAR'
    AND json_type(v, '$.data') = 'OBJECT'
),
ch AS (
  SELECT TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) AS id, type, d
  FROM msg
  WHERE tbl = 'user_info' AND type IN ('insert', 'update', 'delete', 'bootstrap-insert')
    AND TRY_CAST(json_extract_string(d, '$.id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(d, '$.id') AS BIGINT)
                             ORDER BY ts DESC NULLS LAST, xid DESC NULLS LAST,
                                      "partition" DESC, "offset" DESC) = 1
)
-- Instants are given as UTC wall-clock times without a zone.
SELECT id, login_name, nick_name, user_level, birthday, gender,
       timezone('UTC', create_time) AS create_time, timezone('UTC', operate_time) AS operate_time
FROM user_dim WHERE id NOT IN (SELECT id FROM ch)
UNION ALL
SELECT id,
       json_extract_string(d, '$.login_name') AS login_name,
       json_extract_string(d, '$.nick_name') AS nick_name,
       json_extract_string(d, '$.user_level') AS user_level,
       TRY_CAST(json_extract_string(d, '$.birthday') AS DATE) AS birthday,
       json_extract_string(d, '$.gender') AS gender,
       timezone('UTC', try_strptime(json_extract_string(d, '$.create_time') || ' +0800',
                                    '%Y-%m-%d %H:%M:%S %z')) AS create_time,
       timezone('UTC', try_strptime(json_extract_string(d, '$.operate_time') || ' +0800',
                                    '%Y-%m-%d %H:%M:%S %z')) AS operate_time
FROM ch WHERE type <> 'delete'
