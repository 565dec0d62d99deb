"""Impute missing feed attributes by learning from products with known values."""
