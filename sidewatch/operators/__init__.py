"""Reusable DataFrame transformations: indicators and general-purpose operators for the analyses."""
