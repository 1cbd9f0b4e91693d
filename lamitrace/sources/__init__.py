"""Readers of the ERP extracts (Parquet snapshots and JDBC sources) and snapshot loads."""
