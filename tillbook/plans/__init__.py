"""Cleaning plans, analyses and the jobs that run them."""
