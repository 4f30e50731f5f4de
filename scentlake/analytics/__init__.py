"""Market analytics: positioning, arbitrage, value, sentiment, price trends and product similarity."""
