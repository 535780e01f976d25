"""Structured Streaming jobs. Each stores its state and output under one directory and resumes from it on restart."""
