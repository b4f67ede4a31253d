"""Structured Streaming jobs that keep the shop's reports current as purchases arrive."""
