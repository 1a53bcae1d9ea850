"""Column functions: cleaning, time grid, grain masks and revenue-share rules."""
