"""Tickloom builds price tables from raw trades, exchange rates and market series on Spark."""

__version__ = "0.2.0"
