"""Streaming jobs that keep tables up to date as new files arrive.

Restatements can arrive at any time, so the jobs use no watermark and never drop late data. Each job
stores its checkpoint and tables under one target folder and resumes when restarted on that folder.
"""
