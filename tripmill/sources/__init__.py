"""Readers and writers for trip files, lookups, event logs, run logs and stored tables."""
