"""Data sources: input tables, the click topic and streaming replay of stored data."""
