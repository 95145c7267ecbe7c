"""Data sources: run settings, live or recorded RPC responses, landing files and tables."""
