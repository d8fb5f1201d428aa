"""Read raw items, broker messages and archived tables, and convert them to posts."""
