"""End-to-end jobs over a folder of named tables."""
