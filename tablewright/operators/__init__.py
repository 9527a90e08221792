"""Reusable DataFrame transformations, independent of the university and shop schemas."""
