"""Product analytics: market basket analysis, return rates and pricing."""
