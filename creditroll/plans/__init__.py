"""Catalogue analyses and batch jobs built from the operators and models."""
