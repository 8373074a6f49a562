"""Streaming jobs that update tables incrementally as files, documents and forms arrive.

No job uses a watermark: late documents and forms must still count, so state is never evicted. Each
micro-batch is committed atomically with an idempotency key (``receipt``), so a batch replayed after
a restart is not applied twice.
"""
