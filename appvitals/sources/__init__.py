"""Readers for raw tables and writers for derived tables."""
