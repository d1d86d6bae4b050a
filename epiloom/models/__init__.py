"""Deterministic models fitted to the stored facts."""
