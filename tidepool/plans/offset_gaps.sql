-- Stretches of received and of missing offsets in each topic partition.
WITH r AS (
  SELECT topic, "partition", "offset" FROM log_records
  UNION SELECT topic, "partition", "offset" FROM canal_records
  UNION SELECT topic, "partition", "offset" FROM maxwell_records),
runs AS (
  SELECT topic, "partition", min("offset") AS first, max("offset") + 1 AS past
  FROM (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM r)
  GROUP BY topic, "partition", run),
gaps AS (
  SELECT topic, "partition", past AS first,
         lead(first) OVER (PARTITION BY topic, "partition" ORDER BY first) AS past
  FROM runs)
SELECT topic, "partition", first AS from_offset, past AS until_offset, 'received' AS status, past - first AS offsets
FROM runs
UNION ALL
SELECT topic, "partition", first, past, 'missing', past - first FROM gaps WHERE past IS NOT NULL
