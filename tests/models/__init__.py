"""Brute-force reference implementations of the JSON jobs in pure Python, sharing no code with the library.

Each takes the ingested tables and returns the expected rows for the job of the same name.
"""
