-- App-log records the daily-active job cannot use, with the first failing check.
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM log_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj FROM p),
c AS (
  SELECT "partition", "offset", value,
    CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN coalesce(json_type(v, '$.start') = 'NULL', true) THEN NULL
      WHEN coalesce(json_type(v, '$.common') <> 'OBJECT', true) THEN 'no_common'
      WHEN json_extract_string(v, '$.common.mid') IS NULL THEN 'no_mid'
      WHEN NOT coalesce(regexp_matches(json_extract_string(v, '$.ts'), '^-?[0-9]+$'), false) THEN 'bad_ts'
    END AS reject_reason
  FROM o)
SELECT * FROM c WHERE reject_reason IS NOT NULL
