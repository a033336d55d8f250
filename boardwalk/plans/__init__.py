"""End-to-end jobs: each reads a tables folder and returns a DataFrame."""
