"""Table operators: cleaning, deduplication, joins, change logs, quality and retrieval."""
