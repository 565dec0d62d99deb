"""Transform hierarchical product-catalog exports into typed tables and shopping feeds with Spark."""

__version__ = "0.1.0"
