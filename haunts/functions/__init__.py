"""Helpers for JSON messages, timestamps, small arrays and task-local pair counting."""
