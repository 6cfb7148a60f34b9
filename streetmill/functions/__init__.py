"""Reusable column expressions for operators and queries."""
