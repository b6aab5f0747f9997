"""Structured Streaming jobs over the status topic.

Every job writes through ``foreachBatch`` sinks that are idempotent per
micro-batch: a batch replayed after a failure (between the sink write and the
checkpoint commit) rewrites the same output instead of adding to it. Records
captured twice are recognised by their source position, never by payload,
because identical payloads at different offsets are legitimate messages.
"""
