"""Structured Streaming jobs over the incremental scrape feed.

Each job processes the deliveries that are new since its last run with the same output
folder, stops, and returns the table it maintains. Schedule it as often as results are needed.
"""
