"""Readers of dump lines and the statement slicing that turns them into tables."""
