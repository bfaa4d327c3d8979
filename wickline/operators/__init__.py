"""DataFrame-to-DataFrame operators on bars, ticks and indicators."""
