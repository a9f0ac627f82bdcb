"""DataFrame-to-DataFrame operators: typing, selection, joins, rollups, decoding and profiles."""
