-- The offset range each topic partition covers, over all three topics.
WITH r AS (
  SELECT topic, "partition", "offset" FROM log_records
  UNION ALL SELECT topic, "partition", "offset" FROM canal_records
  UNION ALL SELECT topic, "partition", "offset" FROM maxwell_records)
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records
FROM r GROUP BY topic, "partition"
