-- How far each stored position is behind the end of its partition.
WITH r AS (
  SELECT topic, "partition", "offset" FROM log_records
  UNION ALL SELECT topic, "partition", "offset" FROM canal_records
  UNION ALL SELECT topic, "partition", "offset" FROM maxwell_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL)
SELECT l.group_id, l.topic, l.partition_id, l.topic_offset, e.end_offset,
       e.end_offset - l.topic_offset AS lag
FROM offset_ledger l LEFT JOIN ends e ON l.topic = e.topic AND l.partition_id = e."partition"
