"""End-to-end flows composed from the operators: the weekly review, the
profitability report and the audit reports."""
