"""Reading input tables, and writing results, snapshots and intermediate tables."""
