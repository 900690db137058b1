"""Utilities that bound task sizes and make jobs resilient to executor loss."""
