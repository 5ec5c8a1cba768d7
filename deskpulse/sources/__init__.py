"""Declared schemas and table input/output."""
