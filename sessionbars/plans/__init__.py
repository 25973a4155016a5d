"""Composed jobs: each reads the tables of one directory and returns a DataFrame."""
