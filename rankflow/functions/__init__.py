"""Column expressions for date arithmetic, parsing dirty data and computing rank distances."""
