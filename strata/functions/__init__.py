"""Scalar column expressions: text cleaning, typing, money arithmetic and calendar fields."""
