-- The first hundred distinct app-log records in partition, offset order.
-- Instants are given as UTC wall-clock times without a zone.
SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM log_records
ORDER BY "partition", "offset" LIMIT 100
