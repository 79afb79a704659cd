"""Structured Streaming jobs: running play counts, listen counts, hourly listens, and
scoring arriving terrain cells. Each keeps its progress in a checkpoint folder, so a
restarted job resumes without losing or double counting input."""
