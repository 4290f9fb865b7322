"""End-to-end tests for the built-in jobs."""
