"""Batch jobs that write output. Each can be interrupted at any point and safely rerun."""
