"""Column expressions for cleaning codes, money, times and text."""
