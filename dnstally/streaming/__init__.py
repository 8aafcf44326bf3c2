"""The live counting job on Structured Streaming and its replay-safe delta store."""
