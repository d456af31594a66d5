"""KPI, sales, inventory and cash reports built on the star schema."""
