"""Predictive models, evaluated on held-out data against naive baselines."""
