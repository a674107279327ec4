"""voltmart: a Spark star-schema warehouse and reports for electric-vehicle registrations."""

__version__ = "0.1.0"
