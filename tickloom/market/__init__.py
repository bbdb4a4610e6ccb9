"""Market analytics on ingested ticks and stored quotes.

Ticks are aggregated to one row per currency and period before any per-currency window function
runs, so window partition size depends on the time range rather than on tick volume. Operations
that need every tick in order use `tickloom.operators.ordered`.
"""
