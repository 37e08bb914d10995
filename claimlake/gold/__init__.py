"""Gold layer: cost and utilization tables and high-cost cohort analysis over clean claims."""
