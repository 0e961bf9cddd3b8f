"""Rent models: features, splits, least squares, neighbours, forests and attributions."""
