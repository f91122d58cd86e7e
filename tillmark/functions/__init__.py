"""Column expressions for exact arithmetic, time handling and field serialization."""
