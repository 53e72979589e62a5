"""Structured Streaming jobs: request intake, running card history, online scoring, recovery resolution.

Each job reads a feed as a stream, keeps only the state it needs, and writes
through an exactly-once sink with a checkpoint, so a restarted query resumes
where it stopped.
"""
