"""Statistical models fitted to the sales history."""
