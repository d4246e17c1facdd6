"""Reusable DataFrame operators; none of them knows the property domain."""
