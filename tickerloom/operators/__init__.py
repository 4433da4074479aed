"""Reusable DataFrame transformations. None of them depends on the current time or writes to a table."""
