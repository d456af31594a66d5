"""Business planning: allocation of totals, supply plans and what-if scenarios."""
