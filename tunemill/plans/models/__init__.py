"""Statistical models of audio features, track popularity and award wins."""
