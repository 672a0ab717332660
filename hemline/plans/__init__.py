"""End-to-end jobs that read sources, run operators, report metrics and write outputs."""
