"""Usage, adoption and return-on-investment analytics for licensed AI tools, on PySpark."""

__version__ = "0.1.0"
