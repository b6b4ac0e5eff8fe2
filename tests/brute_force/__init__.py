"""Brute-force reference implementations of every query in plain Python, sharing no code with the library."""
