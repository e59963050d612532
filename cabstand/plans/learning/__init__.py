"""Models trained on trip data: tariffs, durations, payment types, demand, zone clustering and anomaly detection."""
