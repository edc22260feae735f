"""Structured Streaming jobs that process impression files incrementally.

Each job processes the available files and returns, or keeps running if `every` sets a trigger interval
(such as "1 minute"). Restarting with the same output directory resumes without losing or duplicating rows.
"""
