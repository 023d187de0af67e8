"""Statistical models fitted to ranking, click and sales data."""
