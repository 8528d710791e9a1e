"""Reusable DataFrame transformations for the jobs in ``jamcast.plans``."""
