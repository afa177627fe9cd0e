"""Idempotent write jobs. Each can be rerun after an interruption without losing or duplicating rows."""
