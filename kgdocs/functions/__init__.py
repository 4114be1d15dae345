"""Column expressions over statement terms and text (no Python UDFs)."""
