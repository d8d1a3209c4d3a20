"""Query plans for mail records and provider responses."""
