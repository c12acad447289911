"""Readers of the complaint export and outside tables, and writers of results."""
