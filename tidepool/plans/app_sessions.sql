-- Each device's visits, separated by more than 30 minutes of silence.
WITH texts AS (SELECT DISTINCT value FROM log_records),
p AS (SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS v FROM texts),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
logs AS (
  SELECT json_extract_string(v, '$.common.mid') AS mid, CAST(json_extract_string(v, '$.ts') AS BIGINT) AS ts,
         coalesce(json_type(v, '$.start') <> 'NULL', false) AS launch,
         coalesce(json_type(v, '$.page') = 'OBJECT', false) AS page
  FROM o
  WHERE json_type(v, '$.common') = 'OBJECT' AND json_extract_string(v, '$.common.mid') IS NOT NULL
    AND regexp_matches(json_extract_string(v, '$.ts'), '^-?[0-9]+$')
),
cut AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) <= 1800000, false) AS goes_on FROM logs
),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
            OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
  FROM cut
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
       count(*) FILTER (launch) AS launches, count(*) FILTER (page) AS pages
FROM numbered GROUP BY mid, visit
