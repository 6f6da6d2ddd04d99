"""Composed reports over the vaccination, case and census tables."""
