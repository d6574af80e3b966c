"""Readers and writers for job records, log events, raw exports and run logs."""
