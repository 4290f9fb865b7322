"""Dataset-agnostic DataFrame operators and fitted stages."""
