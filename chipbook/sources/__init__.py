"""Reading the landing table and the stored tables."""
