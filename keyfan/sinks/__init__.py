"""Sinks for storing extracted data."""
