"""Currency pair graph analysis: routes to the home currency, connected components and arbitrage."""
