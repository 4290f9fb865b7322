"""Event stream dataset. Each event has a user ID, a timestamp and a value."""
