"""Models fitted from aggregates, so training rows are never collected to the driver."""
