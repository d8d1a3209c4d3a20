"""Parse raw lines, payloads and files into typed records. Malformed input never fails a job."""
