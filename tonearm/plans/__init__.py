"""Multi-step batch ETL jobs. Each is safe to rerun."""
