"""Data quality audits for trip data: invalid values, duplicate keys, and late or missing deliveries."""
