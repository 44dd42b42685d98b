"""Reusable DataFrame operators: version selection, duplicate and key checks, ranked windows."""
