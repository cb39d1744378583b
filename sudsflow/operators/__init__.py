"""Reusable DataFrame operators the table jobs are composed of."""
