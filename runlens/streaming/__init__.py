"""Structured Streaming jobs: new export files and newly loaded measurements
are processed once each, and their effect is merged into stored tables."""
