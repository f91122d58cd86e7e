"""End-to-end jobs that read from a warehouse, chain operators and commit the results."""
