"""Declared schemas, validated loading of the raw tables, and stored tables
that are replaced as a whole through an atomic version pointer."""
