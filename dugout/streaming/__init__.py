"""Structured Streaming versions of the jobs, which process new files as they arrive.

Each job stores its checkpoint in its output directory, so rerunning it with the same directory
resumes the stream. Output paths include the micro-batch ID, so a batch that is replayed after a
restart overwrites its own output.
"""
