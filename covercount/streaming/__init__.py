"""Structured Streaming jobs over the change feeds.

Each job's ``writer`` takes a feed as a streaming DataFrame and an output directory, and returns a
``DataStreamWriter`` with its checkpoint set; ``feeds.start`` runs it. Late changes are always
processed, so no job sets a watermark. Results do not depend on arrival order, batch boundaries or
restarts: each micro-batch builds the table version determined by its ID from the previous version.
"""
