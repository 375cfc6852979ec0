"""DataFrame transforms: parsing, routing, dedup, counts, merges, joins."""
