"""Structured Streaming jobs. Each stores its checkpoint and tables in one directory and resumes from it.

No job uses a watermark: mates, files and duplicate rows can arrive arbitrarily late and must still be processed.
"""
