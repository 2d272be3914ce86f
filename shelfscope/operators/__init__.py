"""DataFrame-to-DataFrame operators of the weekly review, profitability and
audit flows."""
