"""Models trained on sales data. Each reports its performance on held-out data."""
