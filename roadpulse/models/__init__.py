"""Traffic models trained on historical data and used to score later data."""
