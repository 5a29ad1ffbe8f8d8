"""Utilities for reading input tables and writing results safely."""
