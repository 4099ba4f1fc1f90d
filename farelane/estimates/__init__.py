"""Estimates with quantified error: sketches, samples and bootstrap confidence intervals."""
