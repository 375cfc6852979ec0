-- Accepted app logs (one JSON object each) with their launch or event topic.
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM log_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs),
o AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj FROM p)
SELECT "partition", "offset",
       CASE WHEN coalesce(json_type(v, '$.start') <> 'NULL', false)
            THEN 'LOG_START' ELSE 'LOG_EVENT' END AS topic,
       value
FROM o WHERE is_obj
