"""Structured Streaming jobs that incrementally update published tables as new files arrive.

Each entry point processes all input that has arrived since its last run and returns the current
result. No watermark is set, because late rows must never be dropped.
"""
