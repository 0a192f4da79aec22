"""Keyword surveillance: search case text for keywords and flag new matches."""
