"""Audience analytics: dashboards, retention and drops in active users.

A user is active if they have an event in either log; receiving a message does not count.
"""
