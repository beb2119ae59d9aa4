"""End-to-end batch jobs. Each reads its sources, writes its output and is safe to rerun."""
