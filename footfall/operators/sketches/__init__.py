"""Sketches over recorded id streams. The streaming jobs apply the same functions per micro-batch."""

# Sort columns that give the order in which arrivals reached the receiver.
ARRIVAL_ORDER = ("received_at", "seq")
