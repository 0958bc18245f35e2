"""Find unusual public contract awards with Spark, from the award feed to the warehouse."""

from tenderlens.rules import Rules

__all__ = ["Rules"]
__version__ = "0.2.0"
