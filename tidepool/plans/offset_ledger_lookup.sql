-- Stored positions of group dau_consumer in topic app_log.
SELECT partition_id, topic_offset FROM offset_ledger
WHERE group_id = 'dau_consumer' AND topic = 'app_log'
