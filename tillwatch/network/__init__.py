"""Graph analysis of card-terminal relationships and neighbouring locations."""
