"""Reusable DataFrame operators: validation, numbering, ranking, membership, audit."""
