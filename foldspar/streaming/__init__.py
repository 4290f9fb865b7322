"""Tables that are updated incrementally as files arrive."""
