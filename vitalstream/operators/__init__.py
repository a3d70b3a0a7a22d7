"""Relational operators over readings, alerts, patients and messages."""
