"""Engagement metrics for posts, sessions, likes and messages."""
