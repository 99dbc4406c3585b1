"""Readers and writers: the only modules besides the plans that touch storage."""
