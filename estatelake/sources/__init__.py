"""Readers for the listing tables, the feed and the crawl log."""
