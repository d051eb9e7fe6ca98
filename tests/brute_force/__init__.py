"""Brute-force Python reference implementations of the queries. They share no code with the library."""
