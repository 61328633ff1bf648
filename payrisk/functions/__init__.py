"""Column expressions for money, time, coordinates, JSON and payment records."""
