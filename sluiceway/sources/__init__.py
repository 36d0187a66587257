"""Data sources: landed tables, API pages, export files, and user-supplied connectors and fetch functions."""
