"""Star schema models: staged trips, dimensions, the trip fact table and monthly revenue."""
