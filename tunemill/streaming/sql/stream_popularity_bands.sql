SELECT * FROM ${tracks_per_band}
