"""DataFrame operators: events, templates, rules, listings, aggregates, joins."""
