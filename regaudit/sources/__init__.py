"""Table readers and writers: Parquet tables, registration CSV files, versioned ledger."""
