"""Column profiling and drift detection between table snapshots."""
