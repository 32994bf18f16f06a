"""Machine learning replacements for the rule-based RFM scores, lifetime value and stock cover."""
