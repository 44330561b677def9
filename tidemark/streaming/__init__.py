"""Structured Streaming: replication of arriving files, keyed state, transitions and flags."""
