"""Catalogue data quality checks: key constraints, value rules, column profiles and duplicates."""
