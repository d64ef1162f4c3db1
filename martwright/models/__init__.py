"""Models trained on the mart: return risk, repeat purchases, segments, recommendations, forecasts and labels."""
