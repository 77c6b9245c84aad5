"""Readers for raw files and landed tables, and record validation rules."""
