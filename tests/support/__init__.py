"""Shared test helpers and synthetic test data."""
