"""Readers and writers for landing-zone feeds, CSV folders, catalog tables and quarantined data."""
