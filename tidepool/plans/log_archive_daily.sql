-- One archive line per accepted app log, under its UTC arrival day.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM log_records),
p AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM recs)
SELECT "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS ingest_date,
       v AS line
FROM p
WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END
