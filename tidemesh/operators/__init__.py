"""Reusable DataFrame steps shared by the query plans."""
