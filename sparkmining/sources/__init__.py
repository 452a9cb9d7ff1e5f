"""Readers and writers: raw line tables, the keyed cell table, text outputs and stages."""
