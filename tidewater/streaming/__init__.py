"""Structured Streaming jobs: landing to bronze, bronze to silver with gold
maintained in the same micro-batch, and the stateful dedup and running
metrics for insert-only flows. Each job returns its `StreamingQuery`;
``available_now=True`` runs a finite catch-up instead of the timer."""
