"""End-to-end jobs that compose operators, write their outputs to disk and are safe to rerun."""
