"""Writers for exports and for the warehouse of published tables."""
