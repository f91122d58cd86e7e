"""Customer segments, buying behaviour per product group and personal offers."""
