"""Daily weather station readings, including duplicate and late-arriving records."""
