"""Structured Streaming intake of reports and follow-up actions with
exactly-once results that survive a stop and restart."""
