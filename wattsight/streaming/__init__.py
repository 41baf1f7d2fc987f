"""Structured Streaming jobs: live fault classification, alerts, running counts, latest reading, audits."""
