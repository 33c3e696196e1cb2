"""Input tables and landed raw files."""
