"""Models fitted to load test results: latency, rate limiting and settings recommendations."""
