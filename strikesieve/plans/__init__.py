"""Screening pipelines: fundamentals, the universe, reports, and the jobs that publish and archive them."""
