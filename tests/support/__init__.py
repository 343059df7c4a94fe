"""Shared test helpers: row builders, synthetic marketplace datasets and assertions."""
