"""Readers for landed tables, response pages, landing files and paginated APIs."""
