-- App-log records from the stored positions of dau_consumer onward.
WITH positions AS (
  SELECT partition_id, topic_offset FROM offset_ledger
  WHERE group_id = 'dau_consumer' AND topic = 'app_log')
SELECT DISTINCT r."partition", r."offset", timezone('UTC', r."timestamp") AS "timestamp", r.value
FROM log_records r LEFT JOIN positions p ON r."partition" = p.partition_id
WHERE p.topic_offset IS NULL OR r."offset" >= p.topic_offset
