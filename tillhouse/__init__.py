"""Tillhouse: a Spark warehouse for the customers, orders and payments of an online marketplace."""

__version__ = "0.1.0"
