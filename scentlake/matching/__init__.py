"""Match store search result cards to catalogue products."""
