"""Structured Streaming jobs.

Runs can arrive weeks late and postings are observed years after publication, so the jobs use no
watermark and never drop late data. Each job stores its checkpoint inside its output folder and
resumes from it when restarted with the same folder.
"""
