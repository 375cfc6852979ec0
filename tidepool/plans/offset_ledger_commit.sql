-- The ledger after committing every stored record as one batch.
WITH r AS (
  SELECT topic, "partition", "offset" FROM log_records
  UNION ALL SELECT topic, "partition", "offset" FROM canal_records
  UNION ALL SELECT topic, "partition", "offset" FROM maxwell_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS until_offset FROM r GROUP BY ALL),
groups(group_id, topic) AS (VALUES ('dau_consumer', 'app_log'), ('canal_router', 'db_canal'), ('maxwell_router', 'db_maxwell')),
new AS (SELECT g.group_id, e.topic, e."partition" AS partition_id, e.until_offset AS topic_offset
        FROM ends e JOIN groups g ON e.topic = g.topic)
SELECT l.group_id, l.topic, l.partition_id, l.topic_offset FROM offset_ledger l
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.group_id = l.group_id AND n.topic = l.topic AND n.partition_id = l.partition_id)
UNION ALL SELECT * FROM new
