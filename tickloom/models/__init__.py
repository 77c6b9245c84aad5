"""Regression models of coin price on time, dominance and market cap, and their evaluation."""
