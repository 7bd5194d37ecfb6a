"""vetline: Spark jobs that check, route and report on contract field-extraction records.

Records of twelve fields extracted from health-plan contract documents are flattened,
validated for presence and parseable amounts, routed to curated and quarantine outputs,
and summarised by DataFrame and SQL reports. Every job is a Spark plan over whole tables.
"""

__all__ = ["spec"]
