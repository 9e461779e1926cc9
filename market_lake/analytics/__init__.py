"""Ratios, valuations, returns and risk metrics computed from the data lake tables."""
