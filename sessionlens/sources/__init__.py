"""Readers and writers for input tables, raw CSV deliveries and restartable output tables."""
