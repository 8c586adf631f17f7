"""Reusable DataFrame operators over an entity table and its audit log."""
