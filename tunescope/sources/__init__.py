"""Readers and writers: raw line tables, nested tune events, typed extracts, CSV."""
