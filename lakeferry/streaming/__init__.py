"""Structured Streaming jobs that apply each batch exactly once, across restarts and replays."""
