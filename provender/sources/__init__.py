"""Table schemas, readers and the stored (materialized) invoice fact."""
