"""Writers: Parquet tables, bronze CSV snapshots, the warehouse, versioned tables."""
