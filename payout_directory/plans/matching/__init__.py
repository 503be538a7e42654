"""Entity resolution for bank and payer name, code and spelling variants that the exact-match loads miss."""
