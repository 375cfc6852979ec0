"""Writers: keyed merges into partitioned tables, the daily archive, topics,
document indexes, reject tables and the offset ledger."""
