"""DataFrame -> DataFrame operators: filters, grain aggregation, joins, upserts and reports."""
