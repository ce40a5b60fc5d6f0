"""Load raw text files into typed tables."""
