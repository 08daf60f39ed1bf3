"""The baseball data model: contracts and builds for the seven curated tables."""
