"""Structured Streaming consumers. Each resumes from its checkpoint and can stop when no input is left."""
