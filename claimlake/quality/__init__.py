"""Data quality checks and profiling for claims, and the quality gate that blocks bad batches."""
