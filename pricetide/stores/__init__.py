"""Job output stores: Parquet tables on shared storage, updated through atomic commits."""
