"""Reusable DataFrame -> DataFrame operators: deduplication, quality rules, history,
change capture, joins and governance transforms."""
