"""Database sources. Every operator works with any source."""
