"""Table builders, audits, ingestion jobs and reports."""
