"""Reusable DataFrame patterns for distributing ordered and iterative computations."""
