"""Quality control, cleaning and cost analytics for medical insurance claims on Apache Spark."""

__version__ = "0.1.0"
