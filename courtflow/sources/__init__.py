"""Landed pages, file feeds and versioned table storage."""
