"""Readers for stage tables and the landing bucket."""
