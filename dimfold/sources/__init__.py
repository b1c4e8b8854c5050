"""Table loading, declared schemas and table storage."""
