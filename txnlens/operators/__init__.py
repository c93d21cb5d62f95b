"""DataFrame operators designed to avoid skew from hot keys, frequent values and duplicate rows."""
