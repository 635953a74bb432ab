"""Table loading with declared schemas and locations for written tables."""
