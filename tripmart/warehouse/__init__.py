"""Incremental jobs that keep a versioned warehouse in sync with its sources.

Each run is one atomic commit through `sources.snapshots`, so an interrupted run is safe to retry.
Its cost scales with the affected dates rather than the full history.
"""
