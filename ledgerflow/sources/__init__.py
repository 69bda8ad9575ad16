"""Readers: warehouse tables, recorded API pages and relational databases."""
