"""Structured Streaming jobs: landed files in, keyed tables out, restartable at any point.

Each job reads a landing folder with `readStream`, processes it in
micro-batches with `foreachBatch`, and keeps its progress in a checkpoint
folder. Every micro-batch writes its output into its own `batch_id`
partition with dynamic overwrite, so a batch that is retried after a failure
replaces what it wrote before instead of adding to it. No watermark drops
late rows: late items are still stored once and still counted.
"""
