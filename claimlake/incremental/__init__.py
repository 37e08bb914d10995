"""Tables spanning all batches that are maintained incrementally, without a full rebuild.

Updates are idempotent and order-independent: replaying or reordering them gives the same result.
"""
