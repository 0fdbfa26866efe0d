"""Statistical models fitted to quote data."""
