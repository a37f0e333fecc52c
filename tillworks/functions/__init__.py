"""Column expressions for exact arithmetic, dates, UUIDs, JSON parsing and geodesic distances."""
