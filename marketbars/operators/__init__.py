"""Batch analytics over bar tables, each a ``DataFrame -> DataFrame`` function.

``bars`` resolves stored rows to current and clean bars; ``rollups``,
``profiles`` and ``insights`` aggregate them; ``alerts`` and ``trends`` raise
alerts and sequence matches; ``quality``, ``feeds`` and ``reconcile`` audit
the stored bars and the raw sources; ``sequence`` carries order-dependent
context along long series in day-sized pieces.
"""
