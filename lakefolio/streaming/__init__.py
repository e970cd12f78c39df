"""File-arrival Structured Streaming jobs with checkpoints and idempotent micro-batches."""
