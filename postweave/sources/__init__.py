"""Readers: landed tables, post files, topic messages and stored media."""
