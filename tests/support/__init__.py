"""Shared test data, assertion helpers and single-machine reference implementations."""
