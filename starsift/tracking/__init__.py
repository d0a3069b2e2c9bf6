"""Run tracking, run history reports and the model registry."""
