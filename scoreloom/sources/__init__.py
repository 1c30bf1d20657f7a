"""Readers and writers for input tables, CSV files, stored outputs, models and the run log."""
