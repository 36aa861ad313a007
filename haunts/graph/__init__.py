"""Analytics on the user and venue graphs derived from check-ins."""
