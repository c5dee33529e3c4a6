"""Whole jobs and ready-made queries wired to the catalogue's landed tables."""
