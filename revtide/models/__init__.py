"""Statistical models fitted to the revenue history."""
