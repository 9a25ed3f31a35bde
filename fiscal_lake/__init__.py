"""PySpark jobs for a public-spending data lake: bronze snapshots and landed pages to silver, marts and reports."""
