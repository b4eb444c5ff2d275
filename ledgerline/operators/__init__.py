"""Reusable DataFrame operators: ids, latest-version picks, merges, checks, history."""
