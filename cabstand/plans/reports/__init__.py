"""Revenue, traffic and zone network reports."""
