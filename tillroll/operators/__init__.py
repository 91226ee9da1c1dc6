"""DataFrame operators: cleaning, joins, reports, audits, analytics and state tables."""
