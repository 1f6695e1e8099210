"""Readers and writers of dumps and of the graph text formats."""
