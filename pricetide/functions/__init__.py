"""Column expressions for parsing dirty data. Malformed input returns null instead of raising."""
