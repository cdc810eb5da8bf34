"""DataFrame operators: cleaning filters, aggregates, joins, ranking and statistics."""
