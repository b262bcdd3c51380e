"""Reusable DataFrame operators: temporal lookups, legs and size-checked broadcasts."""
