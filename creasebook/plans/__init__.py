"""Multi-step batch jobs that load, derive and maintain warehouse tables.

Each job can be interrupted at any point and safely rerun.
"""
