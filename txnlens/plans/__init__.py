"""End-to-end batch jobs that take an input, compose operators and write outputs."""
