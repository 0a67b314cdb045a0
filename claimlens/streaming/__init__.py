"""Structured Streaming jobs: staged logs, de-duplicated payments and live fraud alerts."""
