"""Sources and sinks: CSV and JSON exports, Parquet tables, versioned table sets and relational databases."""
