"""Structured Streaming jobs over appended ERP rows and the change-request feed."""
