"""Shared test utilities: synthetic tables, Python reference implementations and assertions."""
