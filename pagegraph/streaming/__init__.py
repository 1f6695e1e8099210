"""Incremental versions of the extraction reports over a stream of dump chunks."""
