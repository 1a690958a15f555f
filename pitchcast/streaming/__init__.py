"""Structured Streaming jobs.

Each job processes the files available in its input table and returns its output table. Rerunning
with the same ``output_dir`` resumes from the checkpoint. ``serve_requests`` runs until stopped.
"""
