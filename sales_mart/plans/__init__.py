"""Composed plans: staging, the star schema, the stored warehouse and reports."""
