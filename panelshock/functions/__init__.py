"""Column-level building blocks: text parsing, path roles and correlation aggregates."""
