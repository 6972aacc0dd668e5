"""Readers for the landed tables, file listings and stored replies."""
