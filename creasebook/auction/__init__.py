"""Auction planning: shortlists, bid lists, value picks, replacements and spending limits."""
