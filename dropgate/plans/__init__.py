"""Idempotent batch jobs. Each can be interrupted at any point and rerun with the same result."""
