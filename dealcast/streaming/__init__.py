"""Structured Streaming jobs that incrementally update tables as files, deals and scores arrive."""
