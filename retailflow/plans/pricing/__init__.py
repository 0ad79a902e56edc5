"""Price changes: history, validity periods and impact on orders."""
