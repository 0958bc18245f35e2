"""Features shared by multiple models."""

# Store logarithms as low-precision decimals so that sums are exact and models do not depend on
# task completion order.
LOG_TYPE = "decimal(7,4)"
LOG_AMOUNT = f"cast(ln(award_amount) AS {LOG_TYPE})"
