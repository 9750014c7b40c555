"""Structured Streaming jobs over the feed and the crawl log."""
