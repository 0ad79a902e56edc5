"""Data quality for deliveries and typed tables: constraint checks and column profiling."""
