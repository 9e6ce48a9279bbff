"""Batch operators: functions that take a source or a DataFrame and return a DataFrame."""
